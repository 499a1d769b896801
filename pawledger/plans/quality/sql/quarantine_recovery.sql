-- uses: record_verdicts
WITH ids AS (
    SELECT source_system, table_name AS rejected_from_table, record_id AS bad_record_id,
           count(error_reason) AS rejected_count, count(*) - count(error_reason) AS accepted_count,
           max(updated_at) FILTER (error_reason IS NOT NULL) AS last_rejected_at,
           max(updated_at) FILTER (error_reason IS NULL) AS last_accepted_at
    FROM record_verdicts
    GROUP BY ALL
)
SELECT *, CASE WHEN accepted_count = 0 THEN 'unresolved'
               WHEN last_rejected_at > coalesce(last_accepted_at, TIMESTAMP '-infinity') THEN 'stale'
               ELSE 'recovered' END AS outcome
FROM ids
WHERE rejected_count > 0
