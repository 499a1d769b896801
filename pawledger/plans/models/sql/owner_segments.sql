-- uses: owner_master, pet_master, visit_fact, invoice_fact
SELECT source_system, owner_id, (DATE '2025-12-31' - max(visit_date))::INTEGER AS recency_days,
       count(DISTINCT visit_id) AS visit_count, coalesce(sum(invoice_amount), 0)::DECIMAL(18, 2) AS total_amount
FROM owner_master
JOIN pet_master USING (source_system, owner_id)
JOIN visit_fact USING (source_system, pet_id)
LEFT JOIN invoice_fact USING (source_system, visit_id)
WHERE visit_date <= DATE '2025-12-31'
GROUP BY ALL
