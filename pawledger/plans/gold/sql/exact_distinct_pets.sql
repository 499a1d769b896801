-- Visits and truly distinct pets per hospital and month, per hospital, per month and overall.
-- uses: visit_fact
SELECT ['hospital_month', 'hospital', 'month', 'all'][grouping(hospital_id, visit_month) + 1] AS total_level,
       source_system, hospital_id, visit_month, count(*) AS visit_count, count(DISTINCT pet) AS distinct_count
FROM (SELECT *, date_trunc('month', visit_date)::DATE AS visit_month, (source_system, pet_id) AS pet FROM visit_fact)
GROUP BY CUBE ((source_system, hospital_id), visit_month)
HAVING count(*) > 0
