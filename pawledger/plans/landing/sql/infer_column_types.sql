-- uses: landed_values
WITH counted AS (
    SELECT source_system, column_name, count(text) AS value_count,
           count(*) FILTER (lower(text) IN ('true', 'false')) AS boolean_count,
           count(try_cast(text AS BIGINT)) FILTER (text SIMILAR TO '-?[0-9]+') AS bigint_count,
           count(*) FILTER (text SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS number_count,
           count(try_cast(text AS DATE)) FILTER (text SIMILAR TO '\d{4}-\d\d-\d\d' AND text > '0001') AS date_count,
           count(try_cast(text AS TIMESTAMP)) FILTER (
               text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?' AND text > '0001'
           ) AS timestamp_count,
           count(*) FILTER (regexp_matches(text, '^0[0-9]')) AS padded_count
    FROM (SELECT *, trim(value, ' ') AS text FROM landed_values)
    GROUP BY ALL
)
SELECT source_system, column_name,
       CASE value_count WHEN 0 THEN 'string' WHEN boolean_count THEN 'boolean' WHEN bigint_count THEN 'bigint'
            WHEN number_count THEN 'double' WHEN date_count THEN 'date' WHEN timestamp_count THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       value_count, number_count, date_count, timestamp_count,
       inferred_type IN ('bigint', 'double') AND padded_count > 0 AS loses_zeros
FROM counted
