-- Every line after a header, with the reason why it is malformed, if it is.
-- uses: landed_lines
SELECT record.*, coalesce(len(header.fields), 0) AS column_count,
       CASE WHEN header.fields IS NULL THEN 'bad_header'
            WHEN record.fields IS NULL THEN 'bad_quoting'
            WHEN len(record.fields) < len(header.fields) THEN 'too_few_fields'
            WHEN len(record.fields) > len(header.fields) THEN 'too_many_fields' END AS reason
FROM landed_lines AS record
JOIN landed_lines AS header ON header.file_path = record.file_path AND header.line_no = 1
WHERE record.line_no > 1
