WITH first_row AS (
    SELECT
        side, accident_no, deg_urban_name,
        try_cast(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DECIMAL(37, 25)) AS north,
        try_cast(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DECIMAL(37, 25)) AS east,
        north IS NOT NULL AND east IS NOT NULL AS placed,
        list_distinct(list(deg_urban_name) OVER (PARTITION BY side, accident_no)) AS classes
    FROM (
        SELECT 'node' AS side, * FROM accident_node
        UNION ALL BY NAME SELECT 'lite' AS side, * FROM crash_lite
    )
    WHERE accident_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, accident_no ORDER BY source_row_number) = 1
)
SELECT
    count(*) AS crashes,
    count(*) - count(*) FILTER (n.placed) AS without_node_position,
    count(*) - count(*) FILTER (x.placed) AS without_lite_position,
    count(*) FILTER (n.placed AND x.placed) AS in_both,
    count(*) FILTER (n.placed AND x.placed
        AND greatest(abs(n.north - x.north), abs(n.east - x.east)) > 0.0001) AS positions_differ,
    count(*) FILTER (len(n.classes) > 1) AS urban_conflicts,
    count(*) FILTER (len(n.classes) > 1 AND list_contains(n.classes, x.deg_urban_name))
        AS lite_value_among_them
FROM (FROM first_row WHERE side = 'lite') AS x
LEFT JOIN (FROM first_row WHERE side = 'node') AS n USING (accident_no)
