-- uses: daily_revenue_summary, revenue_by_hospital, revenue_by_doctor, top_treatment_summary
-- uses: repeat_visit_summary, visit_patterns, active_pet_summary
SELECT table_name, row_count, coalesce(control, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'daily_revenue_summary', count(*), sum(net_revenue) FROM daily_revenue_summary
    UNION ALL SELECT 'revenue_by_hospital', count(*), sum(net_revenue) FROM revenue_by_hospital
    UNION ALL SELECT 'revenue_by_doctor', count(*), sum(net_revenue) FROM revenue_by_doctor
    UNION ALL SELECT 'top_treatment_summary', count(*), sum(usage_count)::BIGINT FROM top_treatment_summary
    UNION ALL SELECT 'repeat_visit_summary', count(*), sum(total_visit_count)::BIGINT FROM repeat_visit_summary
    UNION ALL SELECT 'visit_patterns', count(*), sum(visit_count)::BIGINT FROM visit_patterns
    UNION ALL SELECT 'active_pet_summary', count(*), count(*) FILTER (is_active) FROM active_pet_summary
) AS reports (table_name, row_count, control)
