-- uses: owner_histories
SELECT source_system, owner_id, valid_from, valid_to, valid_to IS NULL AS is_current, version_no, details.*
FROM owner_histories
WHERE load = 'final'
