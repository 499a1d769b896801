-- uses: export_rows
WITH RECURSIVE owners AS (
    SELECT DISTINCT struct_pack(source_system, owner_id) AS owner, owner_email,
           regexp_replace(owner_phone, '[^0-9]', '', 'g') AS digits
    FROM export_rows
    WHERE owner_id IS NOT NULL
), contacts AS (
    SELECT owner, lower(trim(owner_email, ' ')) AS contact FROM owners WHERE owner_email LIKE '%@%'
    UNION
    SELECT owner, digits FROM owners WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
), reached AS (
    SELECT owner, owner AS member FROM owners
    UNION
    SELECT reached.owner, theirs.owner
    FROM reached JOIN contacts AS mine ON mine.owner = reached.member JOIN contacts AS theirs USING (contact)
)
SELECT owner.source_system, owner.owner_id, min(member).source_system AS cluster_source_system,
       min(member).owner_id AS cluster_owner_id, count(*) AS cluster_size,
       count(DISTINCT member.source_system) AS source_count
FROM reached
GROUP BY owner
