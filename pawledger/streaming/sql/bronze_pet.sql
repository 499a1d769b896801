-- uses: stamped_rows
SELECT pet_id, owner_id AS user_id, hospital_id, pet_name, species, breed, gender,
       try_cast(regexp_extract(birth_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS birth_date,
       try_cast(regexp_extract(weight_kg, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS weight, microchip_number,
       source_system, ingest_date, min(ingest_timestamp) AS ingest_timestamp, file_name,
       first(record_hash ORDER BY ingest_timestamp, record_hash) AS record_hash
FROM stamped_rows
WHERE pet_id IS NOT NULL
GROUP BY ALL
