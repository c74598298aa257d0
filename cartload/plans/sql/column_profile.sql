SELECT table_name, column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(list(value ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[:5] AS top_values,
    coalesce(list(n ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[:5] AS top_counts
FROM export_fields
LEFT JOIN (
    SELECT table_name, column_name, value, count(*) AS n FROM export_cells GROUP BY ALL
) USING (table_name, column_name)
GROUP BY table_name, column_name
