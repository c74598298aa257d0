SELECT table_name, key_value, count(*) AS copies, count(DISTINCT cells) AS versions,
    min(row_no) AS first_row_no
FROM (
    SELECT table_name, row_no, list(value ORDER BY column_name) AS cells,
        max(value) FILTER (column_name = table_name[:-2] || '_id') AS key_value
    FROM export_cells
    WHERE table_name IN ('orders', 'customers', 'products', 'reviews', 'sellers')
    GROUP BY table_name, row_no
)
GROUP BY table_name, key_value
HAVING count(*) > 1
