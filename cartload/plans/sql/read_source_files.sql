SELECT table_name, column_name, count(row_no) AS row_count, count(nullif(value, '')) AS filled,
    coalesce(sum(length(value)), 0)::BIGINT AS characters,
    count(*) FILTER (contains(value, chr(10))) AS multiline
FROM export_fields
LEFT JOIN export_cells USING (table_name, column_name)
GROUP BY table_name, column_name
