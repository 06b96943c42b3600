WITH first_extract AS (
    SELECT accident_no, first(deg_urban_name ORDER BY source_row_number) AS extract_class
    FROM crash_lite GROUP BY ALL
),
agreed AS (
    SELECT accident_no, any_value(deg_urban_name) AS node_class
    FROM accident_node GROUP BY accident_no HAVING count(DISTINCT deg_urban_name) = 1
),
first_road AS (
    SELECT accident_no, first(distance_location ORDER BY source_row_number) AS distance,
        first(direction_location ORDER BY source_row_number) AS direction_from_node
    FROM accident_location GROUP BY ALL
)
SELECT
    accident_no, crash_date, crash_time, node_id, accident_type_code, movement_code AS dca_code,
    light_condition_code, road_geometry_code, severity_code,
    try_cast(regexp_extract(police_attend, '^\d{1,9}$') AS INT) AS police_attend_code,
    speed_zone AS speed_zone_code, speed_limit_kmh, rma AS road_management_authority,
    ifnull(extract_class, node_class) AS deg_urban_name,
    try_cast(regexp_extract(distance, '^\d{1,9}$') AS INT) AS distance_from_node_m,
    direction_from_node, vehicles AS vehicles_involved, killed AS persons_killed,
    seriously_hurt AS persons_seriously_injured, otherwise_hurt AS persons_other_injury,
    unhurt AS persons_not_injured, persons AS persons_involved
FROM valid_crash
LEFT JOIN first_extract USING (accident_no)
LEFT JOIN agreed USING (accident_no)
LEFT JOIN first_road USING (accident_no)
