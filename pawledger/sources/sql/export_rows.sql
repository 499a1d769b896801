-- The rows of the five feeds, matched by column position, with empty texts as nulls.
SELECT nullif(COLUMNS(* EXCLUDE (source_system, file_path, landed_at)), ''), source_system, file_path, landed_at
FROM (
    SELECT *, 'hospital_a' AS source_system FROM hospital_a_export
    UNION ALL SELECT *, 'hospital_b' FROM hospital_b_export
    UNION ALL SELECT *, 'hospital_c' FROM hospital_c_export
    UNION ALL SELECT *, 'hospital_d' FROM hospital_d_export
    UNION ALL SELECT *, 'hospital_e' FROM hospital_e_export
)
