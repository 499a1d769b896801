-- uses: pet_versions
SELECT * EXCLUDE (landed_at, standing) REPLACE (min(created_at) OVER (PARTITION BY source_system, pet_id) AS created_at)
FROM pet_versions
QUALIFY standing = 1
