-- uses: typed_rows
WITH states AS (
    SELECT source_system, pet_id, updated_at AS valid_from, max(owner_id) AS owner_id
    FROM typed_rows
    WHERE pet_id || pet_name || owner_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY owner_id IS DISTINCT FROM lag(owner_id) OVER (PARTITION BY source_system, pet_id ORDER BY valid_from)
)
SELECT source_system, pet_id, valid_from, lead(valid_from) OVER pet AS valid_to, valid_to IS NULL AS is_current,
       (row_number() OVER pet)::INTEGER AS version_no, owner_id
FROM changes
WINDOW pet AS (PARTITION BY source_system, pet_id ORDER BY valid_from)
