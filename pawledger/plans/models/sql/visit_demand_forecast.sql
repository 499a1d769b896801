-- uses: visit_fact
SELECT source_system, hospital_id, DATE '2025-12-04' + ahead AS forecast_date,
       count(*) FILTER (visit_date = DATE '2025-12-04' + ahead) AS actual_visits,
       count(*) FILTER (visit_date = DATE '2025-11-27' + ahead % 7) AS baseline_visits
FROM (SELECT *, unnest(range(28))::INTEGER AS ahead FROM visit_fact)
GROUP BY source_system, hospital_id, ahead
HAVING bool_or(visit_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-03')
