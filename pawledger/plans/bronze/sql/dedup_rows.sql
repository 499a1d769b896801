-- uses: stamped_rows
SELECT * EXCLUDE (file_path, landed_at, file_name, ingest_timestamp, record_hash),
       min(ingest_timestamp) AS ingest_timestamp, file_name,
       first(record_hash ORDER BY ingest_timestamp, record_hash) AS record_hash
FROM stamped_rows
GROUP BY ALL
