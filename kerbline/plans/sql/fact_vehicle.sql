SELECT
    accident_no, vehicle_id, strftime(crash_date, '%Y%m%d')::INT AS date_key, node_id, severity_code,
    vehicle_type AS vehicle_type_code, vehicle_category, occupants,
    greatest(year, year_manufactured) - year_manufactured AS vehicle_age_years
FROM involved_vehicle
