-- uses: invoice_versions
WITH states AS (
    SELECT source_system, invoice_id, arg_min(state, standing) AS old,
           arg_min(state, standing) FILTER (is_trusted) AS new,
           min(created_at) IS DISTINCT FROM min(created_at) FILTER (is_trusted) AS creation_moved
    FROM (
        SELECT *, source_system <> 'hospital_b' OR strftime(landed_at, '%Y-%m') <> '2025-03' AS is_trusted
        FROM invoice_versions
    )
    GROUP BY ALL
)
SELECT source_system, invoice_id, IF(new IS NULL, 'removed', 'reverted') AS change_type,
       old.invoice_amount AS old_amount, new.invoice_amount AS new_amount,
       old.payment_status AS old_status, new.payment_status AS new_status
FROM states
WHERE old IS DISTINCT FROM new OR creation_moved
