-- uses: bronze_hospital, bronze_user, bronze_pet, bronze_visit, bronze_invoice
SELECT table_name, source_system, ingest_date, count(*) AS row_count
FROM (
    SELECT 'bronze_hospital' AS table_name, source_system, ingest_date FROM bronze_hospital
    UNION ALL SELECT 'bronze_user', source_system, ingest_date FROM bronze_user
    UNION ALL SELECT 'bronze_pet', source_system, ingest_date FROM bronze_pet
    UNION ALL SELECT 'bronze_visit', source_system, ingest_date FROM bronze_visit
    UNION ALL SELECT 'bronze_invoice', source_system, ingest_date FROM bronze_invoice
)
GROUP BY ALL
