-- uses: typed_rows
WITH statuses AS (
    SELECT source_system, invoice_id, payment_status, updated_at,
           min(updated_at) FILTER (payment_status = 'Pending') OVER (PARTITION BY source_system, invoice_id)
               AS pending_since,
           payment_status IN ('Paid', 'Failed') AND updated_at >= pending_since AS settles
    FROM typed_rows
    WHERE invoice_id IS NOT NULL
), settled AS (
    SELECT source_system, invoice_id, pending_since, min(updated_at) FILTER (settles) AS settled_at,
           first(payment_status ORDER BY updated_at, payment_status DESC) FILTER (settles) AS outcome
    FROM statuses
    WHERE pending_since IS NOT NULL
    GROUP BY ALL
)
SELECT *, (epoch_us(settled_at) - epoch_us(pending_since)) // 1000000 AS wait_seconds,
       coalesce(settled_at, TIMESTAMP '2026-01-01') > pending_since + INTERVAL 720 HOUR AS is_overdue
FROM settled
