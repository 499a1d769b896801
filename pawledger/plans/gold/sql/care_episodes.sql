-- uses: visits_with_net
WITH marked AS (
    SELECT *, coalesce(visit_date - lag(visit_date) OVER in_order > 14, true) AS opens
    FROM visits_with_net
    WINDOW in_order AS (PARTITION BY source_system, pet_id ORDER BY visit_date, visit_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_system, pet_id ORDER BY visit_date, visit_id) AS episode
    FROM marked
)
SELECT source_system, pet_id, episode::INTEGER AS episode_no, min(visit_date) AS start_date,
       max(visit_date) AS end_date, count(*) AS visit_count, min(diagnosis_code) FILTER (opens) AS first_diagnosis,
       count(*) FILTER (appointment_type = 'Emergency' AND NOT opens) AS emergency_returns,
       sum(net)::DECIMAL(18, 2) AS net_revenue
FROM numbered
GROUP BY ALL
