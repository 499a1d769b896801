-- uses: owner_versions
SELECT owner_id, first_name, last_name, phone, email, address, city, state, NULL::VARCHAR AS zip_code,
       source_system, min(created_at) OVER record AS created_at, updated_at
FROM owner_versions
WINDOW record AS (PARTITION BY source_system, owner_id)
QUALIFY row_number() OVER (record ORDER BY updated_at DESC, first_name DESC, last_name DESC, phone DESC, email DESC,
                                           address DESC, city DESC, state DESC) = 1
