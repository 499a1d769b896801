-- Each current visit with the net and open amounts of its invoices, 0 if it has none.
-- uses: visit_fact, billed_invoices
SELECT visit_fact.*, coalesce(net, 0) AS net, coalesce(open_net, 0) AS open_net
FROM visit_fact LEFT JOIN (
    SELECT source_system, visit_id, sum(net) AS net,
           sum(net) FILTER (payment_status IN ('Pending', 'Failed')) AS open_net
    FROM billed_invoices
    GROUP BY ALL
) USING (source_system, visit_id)
