-- uses: visit_fact, pet_master, scd2_history
SELECT visit.source_system, visit_id, visit.created_at AS recorded_at, pet.owner_id,
       valid_from, phone, email, address, city, state
FROM visit_fact AS visit
LEFT JOIN pet_master AS pet USING (source_system, pet_id)
LEFT JOIN scd2_history AS version
  ON version.source_system = visit.source_system AND version.owner_id = pet.owner_id
 AND valid_from <= visit.created_at AND visit.created_at < coalesce(valid_to, TIMESTAMP 'infinity')
