-- uses: bronze_hospital, bronze_user, bronze_pet, bronze_visit, bronze_invoice
WITH entity_rows AS (
    SELECT 'bronze_hospital' AS table_name, source_system, file_name, hospital_id AS key, to_json(t) AS row
    FROM bronze_hospital AS t
    UNION ALL SELECT 'bronze_user', source_system, file_name, user_id, to_json(t) FROM bronze_user AS t
    UNION ALL SELECT 'bronze_pet', source_system, file_name, pet_id, to_json(t) FROM bronze_pet AS t
    UNION ALL SELECT 'bronze_visit', source_system, file_name, visit_id, to_json(t) FROM bronze_visit AS t
    UNION ALL SELECT 'bronze_invoice', source_system, file_name, invoice_id, to_json(t) FROM bronze_invoice AS t
)
-- Patching an empty object drops the nulls. The five lineage values are never null and do not count.
SELECT table_name, source_system, count(*) AS row_count, count(DISTINCT key) AS key_count,
       count(DISTINCT file_name) AS file_count,
       sum(len(json_keys(json_merge_patch('{}', row))) - 5)::BIGINT AS filled_values
FROM entity_rows
GROUP BY ALL
