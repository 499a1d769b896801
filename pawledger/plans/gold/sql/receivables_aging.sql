-- uses: billed_invoices
SELECT source_system, hospital_id, payment_method,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS invoice_count, sum(net)::DECIMAL(18, 2) AS open_amount,
       sum(IF(payment_status = 'Failed', net, 0))::DECIMAL(18, 2) AS failed_amount, max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2025-12-31' - visit_date AS age FROM billed_invoices)
WHERE payment_status IN ('Pending', 'Failed') AND age >= 0
GROUP BY ALL
