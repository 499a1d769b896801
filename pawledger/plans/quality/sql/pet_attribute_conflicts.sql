-- uses: distinct_records
WITH counted AS (
    SELECT source_system, pet_id, attribute_name, lower(trim(text, ' ')) AS value, count(*) AS records
    FROM (SELECT source_system, pet_id, species, gender, raw.birth_date, microchip_number FROM distinct_records)
    UNPIVOT (text FOR attribute_name IN (species, gender, birth_date, microchip_number))
    WHERE pet_id IS NOT NULL AND value <> ''
    GROUP BY ALL
)
SELECT source_system, pet_id, attribute_name, count(*) AS value_count, sum(records)::BIGINT AS record_count,
       first(value ORDER BY records DESC, value) AS majority_value, max(records) AS majority_count
FROM counted
GROUP BY ALL
HAVING count(*) > 1
