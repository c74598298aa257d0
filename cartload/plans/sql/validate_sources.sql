WITH records AS (
    SELECT table_name, list(coalesce(value, '') ORDER BY column_name) AS cells,
        count(*) - count(nullif(value, '')) AS blanks
    FROM export_cells
    GROUP BY table_name, row_no
), profiles AS (
    SELECT table_name, count(cells) AS row_count, column_count,
        coalesce(sum(blanks), 0)::BIGINT AS null_cells,
        count(cells) - count(DISTINCT cells) AS duplicate_rows
    FROM (SELECT table_name, count(*)::INTEGER AS column_count FROM export_fields GROUP BY ALL)
    LEFT JOIN records USING (table_name)
    GROUP BY table_name, column_count
)
SELECT * FROM profiles
UNION ALL
SELECT 'total', sum(row_count)::BIGINT, NULL, sum(null_cells)::BIGINT, sum(duplicate_rows)::BIGINT
FROM profiles
