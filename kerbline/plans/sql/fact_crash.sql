SELECT
    accident_no, strftime(crash_date, '%Y%m%d')::INT AS date_key, hour AS hour_key, hour_label,
    time_band, ifnull(node_id, -1) AS location_key, node_id, severity_code, accident_type_code,
    light_condition_code, road_geometry_code, speed_zone AS speed_zone_code,
    ifnull(weather_desc, 'Unknown') AS weather_desc, ifnull(surface_desc, 'Unknown') AS surface_desc,
    killed AS persons_killed, seriously_hurt AS persons_seriously_injured,
    otherwise_hurt AS persons_other_injury, unhurt AS persons_not_injured,
    persons AS persons_involved, vehicles AS vehicles_involved
FROM described_crash
