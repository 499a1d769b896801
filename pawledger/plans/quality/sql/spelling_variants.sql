-- uses: export_rows
SELECT column_name, value, count(*) AS row_count,
       first_value(value) OVER commonest AS standard_value, first_value(count(*)) OVER commonest AS standard_count
FROM export_rows
UNPIVOT (value FOR column_name IN (species, appointment_type, treatment_name, medication_name,
                                   payment_method, payment_status))
GROUP BY column_name, value
WINDOW commonest AS (PARTITION BY column_name, lower(trim(value, ' ')) ORDER BY count(*) DESC, value)
QUALIFY value <> standard_value
