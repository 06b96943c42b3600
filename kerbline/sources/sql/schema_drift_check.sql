WITH delivered AS (
    SELECT DISTINCT
        file_id, file_name[:-5] AS table_name,
        regexp_extract(content, '^\x{FEFF}?((?:[^"\r\n]|"[^"]*")*)', 1) AS header,
        [trim(regexp_replace(lower(field), '[^a-z0-9]+', '_', 'g'), '_')
            FOR field IN regexp_extract_all(if(header = '', '', header || ','), '(?:[^",]|"[^"]*")*,')
        ] AS found
    FROM landing_file
    WHERE ends_with(file_name, '.csv')
),
declared AS (
    SELECT table_name, list(column_name ORDER BY place) AS wanted FROM raw_column GROUP BY ALL
)
SELECT
    file_id, table_name,
    CASE WHEN wanted IS NULL THEN 'unknown_table' WHEN found = wanted THEN 'ok'
        WHEN list_has_all(found, wanted) AND list_has_all(wanted, found) THEN 'order_changed'
        ELSE 'columns_changed' END AS status,
    list_sort(list_distinct([c FOR c IN found IF NOT list_contains(wanted, c)])) AS new_columns,
    coalesce(list_sort([c FOR c IN wanted IF NOT list_contains(found, c)]), []) AS missing_columns
FROM delivered LEFT JOIN declared USING (table_name)
