-- uses: distinct_records
SELECT source_system, visit_id, treatment_id, invoice_id, payment_status, raw.updated_timestamp, file_path, landed_at
FROM distinct_records
