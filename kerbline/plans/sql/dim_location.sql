SELECT
    node_id AS location_key, node_id, node_type AS node_type_code, node_type_desc, latitude,
    longitude, lga_name, dtp_region, postcode, road AS road_name, crossing AS intersecting_road_name,
    location_label, lga_name[1] = '(' AS is_unincorporated, has_coordinates
FROM location
UNION ALL BY NAME
SELECT -1 AS location_key, 'Unknown' AS node_type_desc, 'Unknown' AS lga_name,
    'Unknown' AS dtp_region, 'Unknown location' AS location_label, false AS is_unincorporated,
    false AS has_coordinates
