-- Export rows with typed values, and with their 52 texts kept in the struct raw.
-- uses: export_rows
WITH typed AS (
    SELECT * EXCLUDE (visit_date, birth_date, owner_dob, doctor_dob, weight_kg, invoice_amount, tax_amount,
                      discount_amount, created_timestamp, updated_timestamp),
           try_cast(regexp_extract(COLUMNS('_date$|_dob$'), '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
           try_cast(regexp_extract(COLUMNS('weight_kg'), '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(5, 2)),
           try_cast(regexp_extract(COLUMNS('_amount$'), '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)),
           try_cast(regexp_extract(COLUMNS('(.*)_timestamp'),
                                   '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?) *$', 1)
                    AS TIMESTAMP) AS '\1_at',
           struct_pack(*COLUMNS(* EXCLUDE (source_system, file_path, landed_at))) AS raw
    FROM export_rows
)
SELECT *, nullif(upper(trim(medication_name, ' ')), '') AS medication_id,
       visit_id || pet_id || doctor_id || hospital_id || visit_date IS NOT NULL AS has_valid_visit,
       owner_email IS NULL OR owner_email LIKE '%@%' AS has_valid_email,
       coalesce(invoice_amount > 0, false) AS has_positive_amount
FROM typed
