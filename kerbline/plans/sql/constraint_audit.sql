SELECT check_name, count(*) FILTER (violates) AS raw_violations,
    count(*) FILTER (violates AND is_kept) AS kept_violations
FROM (SELECT unnest([
    'one_location_row', 'one_lite_row', 'crash_codes', 'crash_speed_zone', 'person_codes',
    'person_sex', 'vehicle_type', 'node_type', 'node_postcode', 'lookup_description']) AS check_name)
LEFT JOIN constrained_row USING (check_name)
GROUP BY check_name
