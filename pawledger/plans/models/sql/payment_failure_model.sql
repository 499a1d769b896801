-- uses: billed_invoices
SELECT source_system, invoice_id, payment_status = 'Failed' AS is_failed
FROM billed_invoices
WHERE payment_status IN ('Paid', 'Failed') AND visit_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
