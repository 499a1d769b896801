-- The first copy of each record.
-- uses: typed_rows
SELECT * FROM typed_rows QUALIFY row_number() OVER (PARTITION BY source_system, raw ORDER BY landed_at, file_path) = 1
