-- uses: invoice_versions
SELECT invoice_id, state.*, source_system, min(created_at) OVER (PARTITION BY source_system, invoice_id) AS created_at
FROM invoice_versions
QUALIFY standing = 1
