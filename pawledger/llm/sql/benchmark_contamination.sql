WITH texts AS (
    SELECT doc_id, NULL AS item, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)),
worded AS (SELECT *, regexp_extract_all(lower(text), '[0-9a-z\x{80}-\x{10FFFF}]+') AS words FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, item, item_id,
           list(word) OVER (PARTITION BY doc_id, item ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM (SELECT doc_id, item, item_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded)
    QUALIFY len(shingle) = 5 OR start = 0),
wanted AS (
    SELECT item, item_id, shingle, count(*) OVER (PARTITION BY item) AS size FROM shingles WHERE item IS NOT NULL),
matches AS (
    SELECT doc_id, wanted.item_id, count(*) / size AS share
    FROM shingles JOIN wanted USING (shingle) WHERE shingles.item IS NULL
    GROUP BY doc_id, wanted.item, wanted.item_id, size HAVING 2 * count(*) >= size)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
