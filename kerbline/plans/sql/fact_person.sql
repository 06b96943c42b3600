SELECT
    accident_no, person_id, strftime(crash_date, '%Y%m%d')::INT AS date_key, node_id, severity_code,
    injury AS injury_level_code, ifnull(road_user_type_desc, 'Unknown') AS road_user_type_desc,
    ifnull(age_group, 'Unknown') AS age_group,
    if(p.age_group IS NULL, 'Unknown', sex_desc) AS sex_desc,
    vehicle_type AS vehicle_type_code, vehicle_category, taken_to_hospital
FROM involved_person AS p
