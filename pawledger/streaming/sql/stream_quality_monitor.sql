-- uses: checked_rows
SELECT source_system, (landed_at::DATE - days_back::INTEGER)::TIMESTAMP AS period_start,
       (landed_at::DATE - days_back::INTEGER + 7)::TIMESTAMP AS period_end,
       count(*) AS row_count, count(*) FILTER (len(broken) > 0) AS failed_rows,
       failed_rows / row_count AS failure_rate, failed_rows * 20 > row_count AS is_alert
FROM (SELECT *, unnest(range(7)) AS days_back FROM checked_rows)
GROUP BY 1, 2, 3
