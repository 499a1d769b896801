-- uses: rule_checks
SELECT table_name, source_system, rule_name, count(*) FILTER (holds) AS passed_count,
       count(*) FILTER (NOT holds) AS failed_count, count(*) FILTER (NOT holds) / count(*) AS failure_rate
FROM rule_checks
GROUP BY ALL
