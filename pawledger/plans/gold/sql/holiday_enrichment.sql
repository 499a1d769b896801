-- uses: visit_fact
SELECT source_system, visit_id, hospital_id, visit_date,
       visit_date IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday,
       (SELECT string_agg(DISTINCT holiday_name, ', ' ORDER BY holiday_name) FROM holiday_calendar
        WHERE holiday_date = visit_date) AS holiday_names,
       (visit_date - (SELECT max(holiday_date) FROM holiday_calendar WHERE holiday_date <= visit_date))::INTEGER
           AS days_since_holiday
FROM visit_fact
