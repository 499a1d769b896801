-- uses: landed_records
SELECT source_system, file_path, reason, line AS raw_line FROM landed_records WHERE reason IS NOT NULL
