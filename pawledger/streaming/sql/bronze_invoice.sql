-- uses: conform_schema
SELECT * EXCLUDE (ingest_timestamp, file_name, record_hash), min(ingest_timestamp) AS ingest_timestamp, file_name,
       first(record_hash ORDER BY ingest_timestamp, record_hash) AS record_hash
FROM conform_schema
WHERE invoice_id IS NOT NULL
GROUP BY ALL
