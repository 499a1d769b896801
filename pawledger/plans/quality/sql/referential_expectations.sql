-- uses: typed_rows
WITH failing AS (
    SELECT source_system, 'doctor_exists' AS rule_name, doctor_id AS missing_value, visit_id, landed_at
    FROM typed_rows WHERE doctor_id IS NULL
    UNION ALL
    SELECT source_system, 'hospital_exists', hospital_id, visit_id, landed_at
    FROM typed_rows ANTI JOIN practice_sites USING (source_system, hospital_id)
    UNION ALL
    SELECT source_system, 'medication_exists', medication_id, visit_id, landed_at
    FROM typed_rows ANTI JOIN lookup_codes ON code_type = 'medication' AND code = medication_id
)
SELECT source_system, rule_name, missing_value, count(*) AS row_count, count(DISTINCT visit_id) AS visit_count,
       min(landed_at) AS first_landed_at
FROM failing
GROUP BY ALL
