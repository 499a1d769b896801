-- uses: pet_master, owner_master
SELECT source_system, pet_id, pet_name, species, nullif(concat_ws(' ', first_name, last_name), '') AS owner_name
FROM pet_master LEFT JOIN owner_master USING (source_system, owner_id)
