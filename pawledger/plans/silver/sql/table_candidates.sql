-- One row per record and silver table: the record's id there, and whether it is accepted.
-- uses: distinct_records
SELECT source_system, landed_at, created_at, table_name, record_id, is_accepted
FROM distinct_records, LATERAL (
    VALUES ('hospital_master', hospital_id, true),
           ('owner_master', owner_id, has_valid_email),
           ('pet_master', pet_id, owner_id IS NOT NULL AND pet_name IS NOT NULL),
           ('doctor_master', doctor_id, true),
           ('medication_master', medication_id, true),
           ('visit_fact', visit_id, has_valid_visit),
           ('treatment_fact', treatment_id, has_valid_visit AND medication_id IS NOT NULL),
           ('invoice_fact', invoice_id, has_valid_visit AND has_positive_amount)
) AS tables (table_name, record_id, is_accepted)
