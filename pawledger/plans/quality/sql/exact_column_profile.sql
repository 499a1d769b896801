-- The column profile with true distinct counts.
-- uses: export_rows
SELECT source_system, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length,
       count(DISTINCT text) AS distinct_count
FROM export_rows
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_system, file_path, landed_at))))
GROUP BY ALL
