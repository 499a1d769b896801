-- uses: pet_master, visit_fact
WITH chipped AS (
    SELECT source_system, pet_id, created_at, lower(trim(microchip_number, ' ')) AS chip,
           (SELECT count(*) FROM visit_fact WHERE source_system = pet.source_system AND pet_id = pet.pet_id) AS visits
    FROM pet_master AS pet
    WHERE regexp_matches(microchip_number, '[0-9]')
)
SELECT source_system, pet_id, chip, count(*) OVER animal AS id_count,
       count(DISTINCT source_system) OVER animal AS source_count,
       first(source_system) OVER oldest_first AS main_source_system, first(pet_id) OVER oldest_first AS main_pet_id,
       (sum(visits) OVER animal)::BIGINT AS combined_visits
FROM chipped
WINDOW animal AS (PARTITION BY chip),
       oldest_first AS (PARTITION BY chip ORDER BY created_at NULLS LAST, source_system, pet_id)
QUALIFY id_count > 1
