-- Each source's name for each agreed column, taken from the feeds' own column order.
SELECT replace(own.table_name, '_export', '') AS source_system, own.column_name AS header_name,
       agreed.column_name, agreed.ordinal_position AS agreed_position
FROM information_schema.columns AS own
JOIN information_schema.columns AS agreed USING (ordinal_position)
WHERE own.table_name LIKE 'hospital_%_export' AND agreed.table_name = 'hospital_a_export' AND ordinal_position <= 52
