-- uses: typed_rows
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY source_system, raw) > 1 AS is_copy,
           has_positive_amount AND has_valid_visit AS is_accepted
    FROM typed_rows
), judged AS (
    SELECT source_system,
           CASE WHEN is_copy THEN 'duplicate' WHEN invoice_id IS NULL THEN 'no_id' WHEN NOT is_accepted THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY source_system, invoice_id, is_copy, is_accepted
                                        ORDER BY updated_at DESC, visit_id DESC, invoice_amount DESC) > 1
                    THEN 'superseded'
                ELSE 'loaded' END AS outcome,
           try_cast(regexp_extract(raw.invoice_amount, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS amount
    FROM copies
)
SELECT source_system, outcome, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM judged
GROUP BY ALL
