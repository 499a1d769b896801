-- uses: landed_header_fields, column_maps
WITH agreed AS (
    SELECT DISTINCT column_name, agreed_position FROM column_maps
), kept AS (
    SELECT * FROM landed_header_fields LEFT JOIN agreed USING (column_name) WHERE is_kept
), drift AS (
    SELECT file_path, source_system,
           (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM agreed
            WHERE column_name NOT IN (SELECT column_name FROM kept WHERE file_path = file.file_path))
                AS missing_columns,
           (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM kept
            WHERE file_path = file.file_path AND agreed_position IS NULL) AS unknown_columns,
           (SELECT count(*)::INTEGER FROM landed_header_fields
            WHERE file_path = file.file_path AND NOT is_kept) AS dropped_count,
           EXISTS (SELECT 1 FROM kept AS a JOIN kept AS b USING (file_path)
                   WHERE file_path = file.file_path AND a.header_position < b.header_position
                     AND a.agreed_position > b.agreed_position) AS is_reordered
    FROM landing_files AS file
)
SELECT *, missing_columns IS NOT NULL OR unknown_columns IS NOT NULL OR dropped_count > 0 OR is_reordered AS has_drift
FROM drift
