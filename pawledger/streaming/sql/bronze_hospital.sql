-- uses: stamped_rows
SELECT hospital_id, hospital_name, hospital_address, hospital_phone, hospital_email,
       source_system, ingest_date, min(ingest_timestamp) AS ingest_timestamp, file_name,
       first(record_hash ORDER BY ingest_timestamp, record_hash) AS record_hash
FROM stamped_rows
WHERE hospital_id IS NOT NULL
GROUP BY ALL
