-- uses: typed_rows
WITH accepted AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_system, invoice_id
                                 ORDER BY updated_at DESC, visit_id DESC, invoice_amount DESC, tax_amount DESC,
                                          discount_amount DESC, payment_method DESC, payment_status DESC) AS standing
    FROM typed_rows
    WHERE invoice_id IS NOT NULL AND has_positive_amount AND has_valid_visit
)
SELECT source_system, invoice_id, updated_at, file_path, landed_at, min(landed_at) OVER invoice AS first_landed_at,
       max(standing) OVER invoice AS version_count, count(*) OVER invoice AS row_count
FROM accepted
WINDOW invoice AS (PARTITION BY source_system, invoice_id)
QUALIFY row_number() OVER (invoice ORDER BY standing, landed_at, file_path) = 1
