SELECT table_name, column_name, count(*) AS null_count
FROM export_cells
WHERE value IS NULL OR value = ''
GROUP BY table_name, column_name
