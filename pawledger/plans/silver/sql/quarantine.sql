-- uses: record_verdicts
SELECT source_system, table_name AS rejected_from_table, record_id AS bad_record_id, error_reason,
       to_json(raw)::VARCHAR AS raw_data
FROM record_verdicts
WHERE error_reason IS NOT NULL
