-- The export rows as the text that a CSV file holds of them.
-- uses: denormalize_export
SELECT nullif(COLUMNS(* EXCLUDE (created_timestamp, updated_timestamp))::VARCHAR, ''),
       strftime(created_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS created_timestamp,
       strftime(updated_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS updated_timestamp
FROM denormalize_export
