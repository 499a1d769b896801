-- uses: unpivot_roles
SELECT user_id, user_type, first_name, last_name, gender,
       try_cast(regexp_extract(dob, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS dob,
       email, phone, address, city, state, specialization, NULL::VARCHAR AS license_number, hospital_id,
       source_system, ingest_date, min(ingest_timestamp) AS ingest_timestamp, file_name,
       first(record_hash ORDER BY ingest_timestamp, record_hash) AS record_hash
FROM unpivot_roles
WHERE user_id IS NOT NULL
GROUP BY ALL
