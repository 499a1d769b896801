-- Every header field, its name in the shared vocabulary, and whether its column is kept.
-- uses: landed_lines, column_maps
WITH sent AS (
    SELECT file_path, source_system, unnest(fields) AS header_name, generate_subscripts(fields, 1) AS header_position
    FROM landed_lines WHERE line_no = 1
), renamed AS (
    SELECT sent.*, coalesce(column_name, header_name) AS column_name
    FROM sent LEFT JOIN column_maps USING (source_system, header_name)
)
SELECT *, column_name IS NOT NULL
          AND header_position = min(header_position) OVER (PARTITION BY file_path, column_name) AS is_kept
FROM renamed
