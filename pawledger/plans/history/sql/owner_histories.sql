-- The owner history after the load up to July 2025 ('earlier'), and after all rows ('final').
-- uses: owner_versions
WITH states AS (
    SELECT load, source_system, owner_id, updated_at AS valid_from,
           struct_pack(first_name, last_name, phone, email, address, city, state) AS details
    FROM owner_versions
    JOIN (VALUES ('earlier', TIMESTAMP '2025-07-01'), ('final', TIMESTAMP 'infinity')) AS loads (load, cutoff)
      ON landed_at < cutoff
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load, source_system, owner_id, updated_at
                               ORDER BY first_name DESC, last_name DESC, phone DESC, email DESC, address DESC,
                                        city DESC, state DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY load, source_system, owner_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER owner AS valid_to, (row_number() OVER owner)::INTEGER AS version_no
FROM changes
WINDOW owner AS (PARTITION BY load, source_system, owner_id ORDER BY valid_from)
