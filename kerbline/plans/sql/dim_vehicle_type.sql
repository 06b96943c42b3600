SELECT row_number() OVER (ORDER BY vehicle_type)::INT AS vehicle_type_key,
    vehicle_type AS vehicle_type_code, description AS vehicle_type_desc, category AS vehicle_category
FROM vehicle_kind
UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown'
UNION ALL SELECT -2, NULL, 'Not applicable (pedestrian)', 'Not applicable'
