-- The drilled records. Which of them are hit is not fixed.
-- uses: denormalize_export
SELECT source_system, visit_id FROM denormalize_export
