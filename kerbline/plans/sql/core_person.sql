SELECT
    accident_no, person_id, own_vehicle AS vehicle_id, sex, age_group, injury AS injury_level_code,
    try_cast(regexp_extract(road_user_type, '^\d{1,9}$') AS INT) AS road_user_type_code,
    seating_position,
    try_cast(regexp_extract(helmet_belt_worn, '^\d{1,9}$') AS INT) AS helmet_belt_worn_code,
    licence_state, taken_to_hospital,
    try_cast(regexp_extract(ejected_code, '^\d{1,9}$') AS INT) AS ejected_code,
    if(lost_vehicle, ['DQ19'], []) || if(implausible_vehicle, ['DQ20'], []) AS dq_flags
FROM involved_person
