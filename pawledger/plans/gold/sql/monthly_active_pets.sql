-- uses: visit_fact
WITH standing AS (
    SELECT source_system, hospital_id, pet_id, last_day(month) AS month_end,
           bool_or(last_day(month) - visit_date BETWEEN 0 AND 180) AS is_active,
           bool_or(month - 1 - visit_date BETWEEN 0 AND 180) AS was_active
    FROM (SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
          FROM visit_fact)
    GROUP BY ALL
)
SELECT source_system, hospital_id, month_end, count(*) FILTER (is_active) AS active_pets,
       count(*) FILTER (is_active AND NOT was_active) AS gained_pets,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_pets
FROM standing
GROUP BY ALL
