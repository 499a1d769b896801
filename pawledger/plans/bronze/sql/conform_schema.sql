-- uses: stamped_rows
SELECT invoice_id, visit_id, hospital_id, NULL::DATE AS invoice_date,
       try_cast(regexp_extract(COLUMNS('^(invoice|tax|discount)_amount$'), '^ *(-?\d+(\.\d+)?) *$', 1)
           AS DECIMAL(18, 2)),
       NULL::DECIMAL(18, 2) AS net_amount, payment_method, payment_status, insurance_provider,
       source_system, ingest_date, ingest_timestamp, file_name, record_hash
FROM stamped_rows
