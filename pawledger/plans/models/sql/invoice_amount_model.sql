-- uses: billed_invoices
SELECT source_system, invoice_id, invoice_amount
FROM billed_invoices
WHERE visit_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
