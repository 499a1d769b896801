-- uses: typed_rows
SELECT medication_id, trim(medication_name, ' ') AS medication_name, source_system,
       min(created_at) OVER record AS created_at, updated_at
FROM typed_rows
WHERE medication_id IS NOT NULL
WINDOW record AS (PARTITION BY source_system, medication_id)
QUALIFY row_number() OVER (record ORDER BY updated_at DESC, trim(medication_name, ' ') DESC) = 1
