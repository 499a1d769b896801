-- uses: typed_rows
WITH marked AS (
    SELECT source_system, landed_at::DATE AS landing_date, updated_at,
           max(landed_at::DATE) OVER earlier_days AS previous_date, max(updated_at) OVER earlier_days AS previous_high
    FROM typed_rows
    WINDOW earlier_days AS (PARTITION BY source_system ORDER BY landed_at::DATE
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT source_system, landing_date, count(*) AS row_count,
       max(landing_date - previous_date)::INTEGER AS days_since_previous,
       max(greatest(updated_at, previous_high)) AS high_water,
       count(*) FILTER (updated_at < previous_high) AS late_rows,
       max(landing_date - updated_at::DATE)::INTEGER AS max_delay_days, count(*) - count(updated_at) AS untimed_rows
FROM marked
GROUP BY ALL
