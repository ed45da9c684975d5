-- uses: source_columns, source_cells
WITH keys AS (
    SELECT *, regexp_replace(column_name, '.*(zip_code_prefix)$', '\1') AS key_name
    FROM source_columns
), pairs AS (
    SELECT key_name, a.table_name AS from_table, b.table_name AS to_table,
           a.column_name AS from_column, b.column_name AS to_column
    FROM keys a
    JOIN keys b USING (key_name)
    WHERE a.table_name <> b.table_name
)
SELECT pairs.*,
       count(a.table_name) AS from_rows,
       count(a.table_name) - count(a.cell) AS null_rows,
       count(b.cell) AS matched_rows,
       100 * count(b.cell) / nullif(count(a.table_name), 0) AS match_pct
FROM pairs
LEFT JOIN source_cells a ON a.table_name = from_table AND a.column_name = from_column
LEFT JOIN (SELECT DISTINCT * FROM source_cells) b
       ON b.table_name = to_table AND b.column_name = to_column AND b.cell = a.cell
GROUP BY ALL
