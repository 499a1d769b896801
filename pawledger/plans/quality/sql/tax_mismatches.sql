-- uses: invoice_fact
SELECT source_system, invoice_id, visit_id, invoice_amount, tax_amount,
       round(invoice_amount * 0.18, 2)::DECIMAL(10, 2) AS expected_tax,
       (coalesce(tax_amount, 0) - expected_tax)::DECIMAL(18, 2) AS tax_gap,
       CASE WHEN tax_amount IS NULL THEN 'missing'
            WHEN tax_gap < 0 THEN 'undercharged' ELSE 'overcharged' END AS problem
FROM invoice_fact
WHERE tax_amount IS NULL OR abs(tax_gap) > 0.01
