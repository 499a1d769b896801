-- uses: typed_rows
WITH judged AS (
    SELECT source_system, column_name, text, is_typed,
           column_name SIMILAR TO '.*_(amount|kg)' AND text SIMILAR TO ' *-?\d+(\.\d+)? *' AS is_number
    FROM typed_rows, LATERAL (
        VALUES ('visit_date', raw.visit_date, visit_date IS NOT NULL),
               ('birth_date', raw.birth_date, birth_date IS NOT NULL),
               ('owner_dob', raw.owner_dob, owner_dob IS NOT NULL),
               ('doctor_dob', raw.doctor_dob, doctor_dob IS NOT NULL),
               ('created_timestamp', raw.created_timestamp, created_at IS NOT NULL),
               ('updated_timestamp', raw.updated_timestamp, updated_at IS NOT NULL),
               ('weight_kg', raw.weight_kg, weight_kg IS NOT NULL),
               ('invoice_amount', raw.invoice_amount, invoice_amount IS NOT NULL),
               ('tax_amount', raw.tax_amount, tax_amount IS NOT NULL),
               ('discount_amount', raw.discount_amount, discount_amount IS NOT NULL)
    ) AS columns (column_name, text, is_typed)
)
SELECT source_system, column_name, count(*) - count(text) AS null_count, count(*) FILTER (is_typed) AS typed_count,
       count(text) FILTER (NOT is_typed AND is_number) AS overflow_count,
       count(text) FILTER (NOT is_typed AND NOT is_number) AS malformed_count,
       min(text) FILTER (NOT is_typed) AS example_value
FROM judged
GROUP BY ALL
