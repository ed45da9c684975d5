-- uses: source_columns, source_rows
SELECT table_name, column_name, position, data_type, true AS nullable,
       count(source_rows.table_name) AS row_count
FROM source_columns
LEFT JOIN source_rows USING (table_name)
GROUP BY ALL
