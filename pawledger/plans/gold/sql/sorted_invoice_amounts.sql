-- All amounts of each group in ascending order, against which estimated percentiles are judged.
-- uses: billed_invoices
SELECT source_system, hospital_id, appointment_type, list(invoice_amount ORDER BY invoice_amount) AS amounts
FROM billed_invoices
GROUP BY ALL
