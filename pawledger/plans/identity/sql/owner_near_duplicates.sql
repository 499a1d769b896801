-- uses: typed_rows
WITH names AS (
    SELECT DISTINCT source_system, owner_id, owner_dob, owner_state,
           regexp_extract_all(lower(trim(owner_first_name, ' ') || ' ' || trim(owner_last_name, ' ')), '(?s).')
               AS letters
    FROM typed_rows
    WHERE owner_id IS NOT NULL AND trim(owner_first_name, ' ') <> '' AND trim(owner_last_name, ' ') <> ''
), pairs AS (
    -- levenshtein counts bytes, so each pair's code points are first mapped to one-byte characters.
    SELECT a.source_system AS left_source_system, a.owner_id AS left_owner_id,
           b.source_system AS right_source_system, b.owner_id AS right_owner_id,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet,
           levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
                       array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')) AS edits
    FROM names AS a JOIN names AS b USING (owner_dob, owner_state)
    WHERE (a.source_system, a.owner_id) < (b.source_system, b.owner_id)
)
SELECT * EXCLUDE (alphabet, edits), min(edits)::INTEGER AS edit_distance FROM pairs WHERE edits <= 2 GROUP BY ALL
