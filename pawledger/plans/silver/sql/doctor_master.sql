-- uses: typed_rows
SELECT doctor_id, nullif(concat_ws(' ', doctor_first_name, doctor_last_name), '') AS doctor_name,
       doctor_specialization AS specialization, source_system, min(created_at) OVER record AS created_at, updated_at
FROM typed_rows
WHERE doctor_id IS NOT NULL
WINDOW record AS (PARTITION BY source_system, doctor_id)
QUALIFY row_number() OVER (record ORDER BY updated_at DESC, doctor_name DESC, specialization DESC) = 1
