-- uses: landed_values
SELECT file_path, source_system, column_name, header_name, header_position::INTEGER AS header_position,
       count(value) AS filled_count, min(value) AS least_value
FROM landed_values
GROUP BY ALL
