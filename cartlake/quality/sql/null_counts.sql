-- uses: source_cells
SELECT table_name, column_name, count(*) AS null_count
FROM source_cells
WHERE cell IS NULL
GROUP BY ALL
