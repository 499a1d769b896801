-- uses: typed_rows
WITH dated AS (
    SELECT source_system, file_path, raw, min(landed_at) OVER (PARTITION BY source_system, file_path) AS landed_at
    FROM typed_rows
), traced AS (
    SELECT *, first(file_path) OVER (PARTITION BY source_system, raw ORDER BY landed_at, file_path) = file_path
           AS is_new
    FROM dated
)
SELECT source_system, file_path, landed_at, count(*) AS row_count, count(*) - count(DISTINCT raw) AS repeated_in_file,
       count(DISTINCT raw) FILTER (NOT is_new) AS seen_before, count(DISTINCT raw) FILTER (is_new) AS new_records,
       NOT bool_or(is_new) AS is_redelivery
FROM traced
GROUP BY ALL
