-- uses: typed_rows
SELECT visit_id, visit_date, pet_id, doctor_id, hospital_id, appointment_type, NULL::VARCHAR AS visit_reason,
       diagnosis_code, diagnosis_description, source_system, min(created_at) OVER record AS created_at, updated_at
FROM typed_rows
WHERE has_valid_visit
WINDOW record AS (PARTITION BY source_system, visit_id)
QUALIFY row_number() OVER (record ORDER BY updated_at DESC, visit_date DESC, pet_id DESC, doctor_id DESC,
                                           hospital_id DESC, appointment_type DESC, diagnosis_code DESC,
                                           diagnosis_description DESC) = 1
