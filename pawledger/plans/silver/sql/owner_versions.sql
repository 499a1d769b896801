-- uses: typed_rows
SELECT source_system, owner_id, owner_first_name AS first_name, owner_last_name AS last_name, owner_phone AS phone,
       owner_email AS email, owner_address AS address, owner_city AS city, owner_state AS state,
       created_at, updated_at, landed_at
FROM typed_rows
WHERE owner_id IS NOT NULL AND has_valid_email
