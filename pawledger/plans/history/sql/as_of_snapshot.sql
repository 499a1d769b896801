-- uses: owner_histories
SELECT source_system, owner_id, details.*, valid_from, valid_to,
       details IS DISTINCT FROM arg_max(details, valid_from) OVER (PARTITION BY source_system, owner_id)
           AS changed_since
FROM owner_histories
WHERE load = 'final'
QUALIFY valid_from <= TIMESTAMP '2025-04-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-04-01')
