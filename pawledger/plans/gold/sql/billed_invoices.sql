-- Each current invoice with its net amount and its visit.
-- uses: invoice_fact, visit_fact
SELECT visit_fact.*, invoice_id, invoice_amount, coalesce(tax_amount, 0) AS tax,
       coalesce(discount_amount, 0) AS discount,
       invoice_amount + tax - discount AS net, payment_method, payment_status
FROM invoice_fact JOIN visit_fact USING (source_system, visit_id)
