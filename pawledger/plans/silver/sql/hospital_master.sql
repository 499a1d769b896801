-- uses: typed_rows
SELECT hospital_id, hospital_name, source_system, min(created_at) OVER record AS created_at, updated_at
FROM typed_rows
WHERE hospital_id IS NOT NULL
WINDOW record AS (PARTITION BY source_system, hospital_id)
QUALIFY row_number() OVER (record ORDER BY updated_at DESC, hospital_name DESC) = 1
