SELECT
    node_id, node_type, latitude, longitude,
    try_cast(regexp_extract(amg_x, '^-?\d+(\.\d+)?$') AS DOUBLE) AS amg_x,
    try_cast(regexp_extract(amg_y, '^-?\d+(\.\d+)?$') AS DOUBLE) AS amg_y,
    recorded_lga AS lga_name, recorded_region AS dtp_region, postcode,
    try_cast(regexp_extract(road_route_1, '^\d{1,9}$') AS INT) AS road_route_1,
    road_name, road_type, road_name_int AS intersecting_road_name,
    road_type_int AS intersecting_road_type,
    if(has_coordinates, offer[1], 'none') AS coordinate_source,
    recorded_lga[1] = '(' AS is_unincorporated,
    CASE WHEN has_coordinates THEN [] WHEN offer IS NULL THEN ['DQ13'] ELSE ['DQ14'] END AS dq_flags
FROM location
