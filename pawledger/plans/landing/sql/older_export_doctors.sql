-- uses: landed_values
WITH older_columns (source_system, older_column) AS (
    VALUES ('hospital_a', 'doctor_name'), ('hospital_b', 'vet_name'), ('hospital_c', 'physician_name'),
           ('hospital_d', 'doctor_full_name'), ('hospital_e', 'staff_name')
), records AS (
    SELECT source_system, file_path, line_no,
           min(value) FILTER (column_name = 'doctor_id') AS doctor_id,
           coalesce(string_agg(value, ' ' ORDER BY column_name)
                        FILTER (column_name IN ('doctor_first_name', 'doctor_last_name')),
                    min(value) FILTER (column_name = older_column)) AS name,
           min(try_cast(value AS TIMESTAMP)) FILTER (
               column_name = 'updated_timestamp'
               AND value SIMILAR TO ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})? *'
           ) AS updated_at,
           bool_or(column_name = older_column) AS is_older
    FROM landed_values JOIN older_columns USING (source_system)
    GROUP BY source_system, file_path, line_no
)
SELECT source_system, doctor_id,
       first(name ORDER BY updated_at DESC NULLS LAST, name DESC) FILTER (name IS NOT NULL) AS doctor_name,
       first(name ORDER BY updated_at DESC NULLS LAST, name DESC) FILTER (name IS NOT NULL AND is_older) AS older_name,
       count(*) FILTER (is_older) AS older_records, count(*) FILTER (NOT is_older) AS current_records
FROM records
WHERE doctor_id IS NOT NULL
GROUP BY ALL
