-- uses: owner_histories
SELECT source_system, owner_id, valid_from,
       CASE WHEN old.load IS NULL THEN 'added' WHEN new.load IS NULL THEN 'removed' ELSE 'altered' END AS change_type,
       IF(new.load IS NULL, old.valid_to, new.valid_to) AS valid_to, unnest(coalesce(new.details, old.details))
FROM (FROM owner_histories WHERE load = 'earlier') AS old
FULL JOIN (FROM owner_histories WHERE load = 'final') AS new USING (source_system, owner_id, valid_from)
WHERE old.details IS DISTINCT FROM new.details OR old.valid_to IS DISTINCT FROM new.valid_to
