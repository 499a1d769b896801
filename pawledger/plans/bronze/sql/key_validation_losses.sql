-- uses: typed_rows
WITH judged AS (
    SELECT *, unnest(['single', 'composite', 'none']) AS key_list,
           unnest([visit_id IS NOT NULL, visit_id || pet_id || owner_id IS NOT NULL, true]) AS has_keys
    FROM typed_rows
), counted AS (
    SELECT key_list, source_system, count(*) AS rows_in, count(*) FILTER (NOT has_keys) AS null_key_rows,
           CASE WHEN key_list = 'none' THEN count(*)
                ELSE count(DISTINCT (regexp_extract(file_path, '[^/]*$'), landed_at::DATE, raw)) FILTER (has_keys)
           END AS rows_out
    FROM judged
    GROUP BY key_list, source_system
)
SELECT * EXCLUDE (rows_out), rows_in - null_key_rows - rows_out AS repeated_rows, rows_out FROM counted
