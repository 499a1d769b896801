-- uses: write_landing_csv, column_maps
WITH headers AS (
    SELECT source_system, string_agg(header_name, ',' ORDER BY agreed_position) AS line FROM column_maps GROUP BY ALL
), records AS (
    SELECT *, list_count([*COLUMNS(* EXCLUDE (source_system))]) AS filled FROM write_landing_csv
)
SELECT source_system, 'raw/' || source_system || '/2026-01-01' AS folder,
       coalesce(min(line), (SELECT line FROM headers WHERE source_system = 'hospital_a')) AS header_line,
       count(*) AS record_count, sum(filled)::BIGINT AS filled_values,
       coalesce(sum(invoice_amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS invoice_total,
       coalesce(sum(tax_amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS tax_total,
       coalesce(sum(length(owner_address)), 0)::BIGINT AS address_chars
FROM records LEFT JOIN headers USING (source_system)
GROUP BY source_system
