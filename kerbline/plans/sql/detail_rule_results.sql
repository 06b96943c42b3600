WITH listed (rule_id, action, table_names) AS (VALUES
    ('DQ16', 'reject', ['person', 'vehicle', 'atmospheric_cond', 'road_surface_cond', 'sub_dca',
        'accident_node', 'accident_location']),
    ('DQ27', 'reject', ['person', 'vehicle', 'atmospheric_cond', 'road_surface_cond', 'sub_dca']),
    ('DQ11', 'fix', ['accident_node']),
    ('DQ12', 'fix', ['accident_node']),
    ('DQ14', 'fix', ['accident_node', 'crash_lite']),
    ('DQ28', 'fix', ['accident_location']),
    ('DQ22', 'fix', ['vehicle'])
),
failure (rule_id, table_name) AS (
    SELECT rule_id, source_table FROM rejection
    UNION ALL
    SELECT 'DQ11', table_name FROM raw_row WHERE table_name = 'accident_node'
    QUALIFY row_number() OVER (PARTITION BY cells) > 1
    UNION ALL
    SELECT 'DQ12', 'accident_node' FROM accident_node WHERE accident_no IS NOT NULL
    QUALIFY count(DISTINCT deg_urban_name) OVER (PARTITION BY accident_no) > 1
    UNION ALL
    SELECT 'DQ14', table_name FROM raw_position WHERE is_invalid
    UNION ALL
    SELECT 'DQ28', 'accident_location' FROM accident_location WHERE distance_location[1] = '-'
    UNION ALL
    SELECT 'DQ22', 'vehicle' FROM vehicle
    WHERE try_cast(regexp_extract(vehicle_year_manuf, '^\d{1,9}$') AS INT) > 2026
        OR vehicle_year_manuf IN ('0', '1900')
)
SELECT rule_id, table_name, action, row_count AS rows_checked, count(failure.rule_id) AS rows_failed
FROM (SELECT rule_id, action, unnest(table_names) AS table_name FROM listed)
JOIN raw_table USING (table_name)
LEFT JOIN failure USING (rule_id, table_name)
GROUP BY ALL
