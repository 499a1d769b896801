-- uses: visits_with_net, treatment_fact
WITH treated AS (
    SELECT source_system, visit_id, count(*) AS treatments,
           string_agg(DISTINCT medication_id, ',' ORDER BY medication_id) AS medications
    FROM treatment_fact
    GROUP BY ALL
)
SELECT source_system, visit_id, pet_id, (row_number() OVER pet)::INTEGER AS visit_seq, visit_date,
       (visit_date - lag(visit_date) OVER pet)::INTEGER AS days_since_previous, diagnosis_code,
       coalesce(treatments, 0) AS treatment_count, medications,
       net::DECIMAL(18, 2) AS net_billed, (sum(net) OVER pet)::DECIMAL(18, 2) AS billed_so_far
FROM visits_with_net LEFT JOIN treated USING (source_system, visit_id)
WINDOW pet AS (PARTITION BY source_system, pet_id ORDER BY visit_date, visit_id)
