-- uses: billed_invoices
WITH earned AS (
    SELECT source_system, hospital_id, visit_date, sum(net) AS net
    FROM billed_invoices
    WHERE visit_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY ALL
), aged AS (
    SELECT *, revenue_date - visit_date AS age
    FROM (SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS revenue_date
          FROM earned)
)
SELECT source_system, hospital_id, revenue_date,
       sum(IF(age = 0, net, 0))::DECIMAL(18, 2) AS net_revenue,
       sum(IF(age BETWEEN 0 AND 6, net, 0))::DECIMAL(18, 2) AS net_7_days,
       sum(IF(age BETWEEN 0 AND 27, net, 0))::DECIMAL(18, 2) AS net_28_days,
       sum(IF(age >= 0 AND year(visit_date) = year(revenue_date), net, 0))::DECIMAL(18, 2) AS net_year_to_date,
       (sum(IF(age = 364, net, 0)) FILTER (revenue_date - 364 >= DATE '2024-01-01'))::DECIMAL(18, 2) AS net_364_days_ago
FROM aged
GROUP BY ALL
