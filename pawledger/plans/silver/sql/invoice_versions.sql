-- The accepted versions of each invoice; the one with the least standing wins.
-- uses: typed_rows
SELECT source_system, invoice_id, created_at, landed_at,
       struct_pack(visit_id, invoice_amount, tax_amount, discount_amount, payment_method, payment_status) AS state,
       row_number() OVER (PARTITION BY source_system, invoice_id
                          ORDER BY updated_at DESC, visit_id DESC, invoice_amount DESC, tax_amount DESC,
                                   discount_amount DESC, payment_method DESC, payment_status DESC) AS standing
FROM typed_rows
WHERE invoice_id IS NOT NULL AND has_positive_amount AND has_valid_visit
