-- uses: export_rows
SELECT replace(id_column, '_id', '') AS entity, source_system, natural_id,
       IF(min(landed_at) < TIMESTAMP '2025-01-01', 1, 2) AS first_run
FROM export_rows
UNPIVOT (natural_id FOR id_column IN (hospital_id, owner_id, pet_id, doctor_id, visit_id, treatment_id, invoice_id))
GROUP BY id_column, source_system, natural_id
