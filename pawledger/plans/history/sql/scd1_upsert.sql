-- uses: pet_versions, pet_master
WITH earlier AS (
    SELECT source_system, pet_id,
           arg_min((pet_name, species, breed, gender, birth_date, weight_kg, microchip_number, owner_id), standing)
               AS state
    FROM pet_versions
    WHERE landed_at < TIMESTAMP '2025-07-01'
    GROUP BY ALL
)
SELECT source_system, pet_master.* EXCLUDE (source_system),
       CASE WHEN earlier.pet_id IS NULL THEN 'inserted'
            WHEN state IS DISTINCT FROM (pet_name, species, breed, gender, birth_date, weight_kg,
                                         microchip_number, owner_id) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM pet_master LEFT JOIN earlier USING (source_system, pet_id)
