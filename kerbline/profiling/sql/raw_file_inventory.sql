SELECT
    table_name, row_count, count(*)::INT AS column_count,
    row_count - distinct_rows AS duplicate_rows, sum(row_count - filled)::BIGINT AS null_cells,
    (count(*) FILTER (filled = 0))::INT AS empty_columns,
    (count(*) FILTER (filled = row_count))::INT AS complete_columns
FROM (SELECT table_name, column_name, count(value) AS filled FROM raw_cell GROUP BY ALL)
JOIN raw_table USING (table_name)
GROUP BY table_name, row_count, distinct_rows
