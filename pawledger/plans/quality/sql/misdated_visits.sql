-- uses: visit_fact, pet_master
WITH judged AS (
    SELECT source_system, visit_id, pet_id, visit_date, birth_date, visit_fact.created_at::DATE AS recorded_on,
           [IF(visit_date < birth_date, 'before_birth', NULL),
            IF(visit_date > recorded_on + 366, 'over_a_year_ahead', NULL)] AS faults
    FROM visit_fact LEFT JOIN pet_master USING (source_system, pet_id)
)
SELECT * EXCLUDE (faults), array_to_string(faults, ',') AS failed_rules, list_count(faults)::INTEGER AS failed_count
FROM judged
WHERE failed_count > 0
