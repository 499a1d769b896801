-- uses: owner_master, pet_master, visits_with_net
WITH owned AS (
    SELECT *, count(visit_id) OVER (PARTITION BY source_system, owner_id, hospital_id) AS visits_there
    FROM (SELECT source_system, owner_id, city FROM owner_master)
    LEFT JOIN (SELECT source_system, owner_id, pet_id FROM pet_master) USING (source_system, owner_id)
    LEFT JOIN visits_with_net USING (source_system, pet_id)
), owners AS (
    SELECT source_system, owner_id, city, count(DISTINCT pet_id) AS pet_count, count(visit_id) AS visit_count,
           max(visit_date) AS last_visit_date,
           first(hospital_id ORDER BY visits_there DESC, hospital_id) AS usual_hospital_id,
           coalesce(sum(net), 0)::DECIMAL(18, 2) AS net_revenue,
           coalesce(sum(open_net), 0)::DECIMAL(18, 2) AS open_amount
    FROM owned
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY net_revenue DESC) AS revenue_rank FROM owners
