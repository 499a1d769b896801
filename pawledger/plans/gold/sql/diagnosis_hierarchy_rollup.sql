-- uses: visit_fact
WITH RECURSIVE reached AS (
    SELECT diagnosis_code, diagnosis_code AS code FROM visit_fact
    UNION
    SELECT diagnosis_code, parent_code
    FROM reached JOIN lookup_codes USING (code)
    WHERE code_type = 'diagnosis' AND parent_code IS NOT NULL
)
SELECT code,
       (SELECT min(code_label) FROM lookup_codes WHERE code_type = 'diagnosis' AND code = reached.code) AS code_label,
       count(*) FILTER (code = diagnosis_code) AS direct_visits, count(*) AS total_visits,
       count(DISTINCT (source_system, pet_id)) AS pet_count
FROM visit_fact JOIN reached USING (diagnosis_code)
GROUP BY code
