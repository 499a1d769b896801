-- uses: stamped_rows
SELECT visit_id, pet_id, doctor_id, hospital_id,
       try_cast(regexp_extract(visit_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS visit_date,
       NULL::TIMESTAMP AS visit_time, appointment_type, diagnosis_code, diagnosis_description,
       NULL::VARCHAR AS treatment_notes, NULL::VARCHAR AS visit_status, treatment_id, treatment_name, medication_name,
       dosage,
       source_system, ingest_date, min(ingest_timestamp) AS ingest_timestamp, file_name,
       first(record_hash ORDER BY ingest_timestamp, record_hash) AS record_hash
FROM stamped_rows
WHERE visit_id IS NOT NULL
GROUP BY ALL
