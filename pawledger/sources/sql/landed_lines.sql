-- Every non-empty line of every landed file, split into values if its quoting is sound.
WITH split_files AS (
    SELECT file_path, source_system, landed_at,
           [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
               AS lines
    FROM landing_files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split_files
)
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+') THEN [
           nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END, '')
           FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*)?,')
       ] END AS fields
FROM numbered
