-- uses: stamped_rows
SELECT 'OWNER' AS user_type, owner_id AS user_id, owner_first_name AS first_name, owner_last_name AS last_name,
       owner_gender AS gender, owner_dob AS dob, owner_email AS email, owner_phone AS phone, owner_address AS address,
       owner_city AS city, owner_state AS state, NULL::VARCHAR AS specialization, hospital_id,
       source_system, ingest_date, ingest_timestamp, file_name, record_hash
FROM stamped_rows
UNION ALL
SELECT 'DOCTOR', doctor_id, doctor_first_name, doctor_last_name, doctor_gender, doctor_dob, doctor_email, doctor_phone,
       doctor_address, doctor_city, doctor_state, doctor_specialization, hospital_id,
       source_system, ingest_date, ingest_timestamp, file_name, record_hash
FROM stamped_rows
