WITH classed AS (
    SELECT
        table_name, north::DOUBLE AS y, east::DOUBLE AS x,
        CASE WHEN latitude || longitude IS NULL THEN 'missing'
            WHEN north || east IS NULL THEN 'non_numeric'
            WHEN trim(north, '-0.') = '' OR trim(east, '-0.') = '' THEN 'zero'
            WHEN NOT in_box THEN 'outside' ELSE 'valid' END AS class
    FROM raw_position
)
SELECT
    table_name, count(class) AS row_count, count(*) FILTER (class = 'missing') AS missing_rows,
    count(*) FILTER (class = 'non_numeric') AS non_numeric_rows,
    count(*) FILTER (class = 'zero') AS zero_rows, count(*) FILTER (class = 'outside') AS outside_rows,
    count(*) FILTER (class = 'valid') AS valid_rows, min(y) AS min_latitude, max(y) AS max_latitude,
    min(x) AS min_longitude, max(x) AS max_longitude
FROM (SELECT unnest(['accident_node', 'crash_lite']) AS table_name)
LEFT JOIN classed USING (table_name)
GROUP BY table_name
