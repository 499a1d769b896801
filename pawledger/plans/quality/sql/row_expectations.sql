-- uses: checked_rows
SELECT source_system, file_path, visit_id, treatment_id, invoice_id,
       array_to_string(broken, ',') AS failed_rules, len(broken)::INTEGER AS failed_count
FROM checked_rows
WHERE len(broken) > 0
