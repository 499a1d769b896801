-- uses: stamped_rows
SELECT source_system, visit_id, treatment_id, invoice_id, file_name, ingest_timestamp, ingest_date FROM stamped_rows
