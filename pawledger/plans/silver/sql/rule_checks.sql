-- One row per record, table whose id it has, and rule of that table.
-- uses: distinct_records
SELECT source_system, raw, updated_at, table_name, record_id, rule_name, holds
FROM distinct_records, LATERAL (
    VALUES ('owner_master', owner_id, 'email_invalid', has_valid_email),
           ('pet_master', pet_id, 'owner_id_missing', owner_id IS NOT NULL),
           ('pet_master', pet_id, 'pet_name_missing', pet_name IS NOT NULL),
           ('visit_fact', visit_id, 'doctor_missing', doctor_id IS NOT NULL),
           ('visit_fact', visit_id, 'hospital_missing', hospital_id IS NOT NULL),
           ('visit_fact', visit_id, 'pet_id_missing', pet_id IS NOT NULL),
           ('visit_fact', visit_id, 'visit_date_missing', visit_date IS NOT NULL),
           ('treatment_fact', treatment_id, 'medication_missing', medication_id IS NOT NULL),
           ('treatment_fact', treatment_id, 'visit_missing', has_valid_visit),
           ('invoice_fact', invoice_id, 'amount_not_positive', has_positive_amount),
           ('invoice_fact', invoice_id, 'visit_missing', has_valid_visit)
) AS checks (table_name, record_id, rule_name, holds)
WHERE record_id IS NOT NULL
