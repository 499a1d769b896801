-- uses: denormalize_export
SELECT source_system, visit_id, pet_id, invoice_id, invoice_amount FROM denormalize_export
