WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
phrases AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS uses FROM phrases WHERE len(phrase) = 5),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE uses > 1)
    GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
