SELECT source_table, core_table, row_count AS source_rows, count(rule_id) AS rejections,
    count(DISTINCT source_row_number) AS rejected_rows, core_rows
FROM core_count
JOIN raw_table ON table_name = source_table
LEFT JOIN rejection USING (source_table)
GROUP BY ALL
