-- uses: visit_fact
WITH visits AS (
    SELECT *, date_trunc('month', min(visit_date) OVER (PARTITION BY source_system, pet_id))::DATE AS cohort_month
    FROM visit_fact
    WHERE visit_date <= DATE '2025-12-31'
), sized AS (
    SELECT *, count(DISTINCT pet_id) OVER (PARTITION BY source_system, cohort_month) AS cohort_size FROM visits
)
SELECT source_system, cohort_month, date_diff('month', cohort_month, visit_date)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT pet_id) AS visiting_pets, count(DISTINCT pet_id) / cohort_size AS retention_rate
FROM sized
GROUP BY 1, 2, 3, 4
