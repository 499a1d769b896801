-- uses: landed_header_fields
SELECT file_path, source_system, header_name, header_position::INTEGER AS header_position
FROM landed_header_fields
WHERE NOT is_kept
