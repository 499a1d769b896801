-- The accepted versions of each pet; the one with the least standing wins.
-- uses: typed_rows
SELECT pet_id, pet_name, species, breed, gender, birth_date, weight_kg, microchip_number, owner_id,
       source_system, created_at, updated_at, landed_at,
       row_number() OVER (PARTITION BY source_system, pet_id
                          ORDER BY updated_at DESC, pet_name DESC, species DESC, breed DESC, gender DESC,
                                   birth_date DESC, weight_kg DESC, microchip_number DESC, owner_id DESC) AS standing
FROM typed_rows
WHERE pet_id IS NOT NULL AND pet_name IS NOT NULL AND owner_id IS NOT NULL
