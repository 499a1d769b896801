-- The content hash covers the texts' bytes, with FF between two of them and FE for a null.
-- uses: stamped_rows
WITH listed AS (
    SELECT *, [source_system, *COLUMNS(* EXCLUDE (source_system, file_path, landed_at, file_name, ingest_timestamp,
                                                  ingest_date, record_hash))] AS texts
    FROM stamped_rows
)
SELECT source_system, visit_id, treatment_id, invoice_id, record_hash,
       sha256(unhex(array_to_string([coalesce(hex(text), 'FE') FOR text IN texts], 'FF'))) AS content_hash
FROM listed
