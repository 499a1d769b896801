-- uses: invoice_versions
WITH states AS (
    SELECT source_system, invoice_id, arg_min(state, standing) FILTER (landed_at < TIMESTAMP '2025-07-01') AS old,
           arg_min(state, standing) AS new
    FROM invoice_versions
    GROUP BY ALL
)
SELECT source_system, invoice_id, IF(old IS NULL, 'inserted', 'updated') AS change_type,
       old.invoice_amount AS old_amount, new.invoice_amount AS new_amount,
       old.payment_status AS old_status, new.payment_status AS new_status
FROM states
WHERE old IS DISTINCT FROM new
