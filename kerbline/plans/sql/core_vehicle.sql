SELECT
    accident_no, vehicle_id, vehicle_type AS vehicle_type_code, year_manufactured,
    vehicle_body_style AS body_style, vehicle_make AS make, reg_state AS registration_state,
    fuel_type AS fuel_type_code, road_surface_type_desc AS road_surface_type,
    traffic_control_desc AS traffic_control, occupants AS total_occupants,
    try_cast(regexp_extract(level_of_damage, '^\d{1,9}$') AS INT) AS level_of_damage_code,
    try_cast(regexp_extract(towed_away_flag, '^\d{1,9}$') AS INT) AS towed_away_code,
    try_cast(regexp_extract(caught_fire, '^\d{1,9}$') AS INT) AS caught_fire_code
FROM involved_vehicle
