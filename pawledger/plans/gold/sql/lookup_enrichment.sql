-- uses: treatment_fact, visit_fact, pet_master, owner_master
SELECT source_system, treatment_id, visit_id, treatment_name, medication_id,
       (SELECT min(code_label) FROM lookup_codes WHERE code_type = 'treatment' AND code = treatment_name)
           AS treatment_category,
       (SELECT min(code_label) FROM lookup_codes WHERE code_type = 'medication' AND code = medication_id) AS frequency,
       (SELECT min(code_label) FROM lookup_codes WHERE code_type = 'diagnosis' AND code = diagnosis_code)
           AS visit_reason,
       (SELECT min(code_label) FROM lookup_codes WHERE code_type = 'city' AND code = city) AS zip_code
FROM treatment_fact
JOIN visit_fact USING (source_system, visit_id)
LEFT JOIN pet_master USING (source_system, pet_id)
LEFT JOIN owner_master USING (source_system, owner_id)
