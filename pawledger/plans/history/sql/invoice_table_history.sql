-- Builds the whole table for every landing day, and compares each state with the one before.
-- uses: export_rows, invoice_versions
WITH days AS (
    SELECT DISTINCT source_system, landed_at::DATE AS landing_date FROM export_rows
), states AS (
    SELECT days.source_system, landing_date, invoice_id, arg_min(state, standing) AS state
    FROM days LEFT JOIN invoice_versions AS version
      ON version.source_system = days.source_system AND landed_at::DATE <= landing_date
    GROUP BY ALL
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY source_system, invoice_id ORDER BY landing_date) AS previous FROM states
)
SELECT source_system, landing_date, (row_number() OVER (PARTITION BY source_system ORDER BY landing_date))::INTEGER
       AS version_no,
       count(invoice_id) FILTER (previous IS NULL) AS inserted_count,
       count(previous) FILTER (previous IS DISTINCT FROM state) AS updated_count, count(invoice_id) AS total_rows
FROM compared
GROUP BY source_system, landing_date
