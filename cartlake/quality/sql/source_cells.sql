-- uses: source_rows, source_columns
SELECT table_name, column_name, cell
FROM (
    FROM source_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SEMI JOIN source_columns USING (table_name, column_name)
