SELECT
    table_name, column_name,
    CASE WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '-?\d+'))
            THEN if(bool_or(regexp_matches(value, '^0\d')), 'code (leading zeros)', 'integer')
        WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'decimal'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(value, '\d\d:\d\d:\d\d')) THEN 'time'
        ELSE 'text' END AS type_guess,
    count(source_row_number) - count(value) AS nulls,
    round(10000 * (count(source_row_number) - count(value)) / nullif(count(source_row_number), 0))
        / 100 AS null_pct,
    count(DISTINCT value) AS distinct_values,
    arg_min(value, source_row_number) FILTER (value IS NOT NULL) AS example
FROM raw_cell
GROUP BY table_name, column_name
