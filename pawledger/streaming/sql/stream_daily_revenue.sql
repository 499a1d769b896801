-- uses: billed_invoices
SELECT source_system, hospital_id, visit_date AS revenue_date, count(*) AS invoice_count,
       sum(net)::DECIMAL(18, 2) AS net_revenue, sum(IF(payment_status = 'Paid', net, 0))::DECIMAL(18, 2) AS paid_revenue
FROM billed_invoices
GROUP BY ALL
