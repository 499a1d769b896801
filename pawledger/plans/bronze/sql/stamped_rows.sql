-- Export rows with their lineage.
-- uses: export_rows
SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name, landed_at AS ingest_timestamp,
       landed_at::DATE AS ingest_date,
       sha256(concat_ws('||', *COLUMNS(* EXCLUDE (file_path, landed_at)), regexp_extract(file_path, '[^/]*$'),
                        strftime(landed_at, '%Y-%m-%d %H:%M:%S'), strftime(landed_at, '%Y-%m-%d'))) AS record_hash
FROM export_rows
