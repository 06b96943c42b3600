SELECT table_name, column_name, value, count(*) AS row_count
FROM raw_cell
WHERE source_row_number IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY count(value) OVER (PARTITION BY table_name, column_name) <= 12
