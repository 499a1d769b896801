-- One row per record and table that checks it; error_reason is null if the table accepts it.
-- uses: rule_checks
SELECT source_system, raw, updated_at, table_name, record_id,
       string_agg(rule_name, ',' ORDER BY rule_name) FILTER (NOT holds) AS error_reason
FROM rule_checks
GROUP BY ALL
