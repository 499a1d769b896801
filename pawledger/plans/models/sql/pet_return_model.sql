-- uses: visit_fact
SELECT source_system, pet_id, count(*) FILTER (days_after <= 0) AS prior_visits,
       (-max(days_after) FILTER (days_after <= 0))::INTEGER AS days_since_last_visit,
       bool_or(days_after BETWEEN 1 AND 180) AS did_return
FROM (SELECT *, visit_date - DATE '2025-06-30' AS days_after FROM visit_fact)
GROUP BY ALL
HAVING prior_visits > 0
