-- uses: typed_rows
SELECT treatment_id, visit_id, medication_id, treatment_name, NULL::VARCHAR AS treatment_category, source_system,
       dosage, NULL::VARCHAR AS frequency, min(created_at) OVER record AS created_at
FROM typed_rows
WHERE treatment_id IS NOT NULL AND medication_id IS NOT NULL AND has_valid_visit
WINDOW record AS (PARTITION BY source_system, treatment_id)
QUALIFY row_number() OVER (record ORDER BY updated_at DESC, visit_id DESC, medication_id DESC, treatment_name DESC,
                                           dosage DESC) = 1
