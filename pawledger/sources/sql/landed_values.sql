-- Every value of every well-formed record, by kept column.
-- uses: landed_records, landed_header_fields
WITH placed AS (
    SELECT file_path, landed_at, line_no, unnest(fields) AS value, generate_subscripts(fields, 1) AS header_position
    FROM landed_records WHERE reason IS NULL
)
SELECT * EXCLUDE (is_kept) FROM placed JOIN landed_header_fields USING (file_path, header_position) WHERE is_kept
