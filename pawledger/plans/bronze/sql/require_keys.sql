-- uses: export_rows
SELECT * FROM export_rows WHERE visit_id IS NOT NULL AND pet_id IS NOT NULL AND owner_id IS NOT NULL
