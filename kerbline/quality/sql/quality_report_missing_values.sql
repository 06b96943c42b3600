SELECT *, round(10000 * missing_rows / nullif(total_rows, 0)) / 100 AS missing_pct
FROM (
    SELECT 'crash_location' AS field, count(*) - count(node_id) AS missing_rows,
        count(*) AS total_rows FROM valid_crash
    UNION ALL SELECT 'crash_weather_absent', count(*) - count(weather_desc), count(*)
        FROM described_crash
    UNION ALL SELECT 'crash_weather_not_known', count(weather_desc) FILTER (weather = 'Not known'),
        count(*) FROM described_crash
    UNION ALL SELECT 'crash_surface_not_known', count(surface_desc) FILTER (surface = 'Not known'),
        count(*) FROM described_crash
    UNION ALL SELECT 'crash_speed_limit', count(*) - count(speed_limit_kmh), count(*)
        FROM valid_crash
    UNION ALL SELECT 'person_age_group', count(*) FILTER (age_group = 'Unknown'), count(*)
        FROM kept_person
    UNION ALL SELECT 'person_sex', count(*) - count(nullif(sex, 'U')), count(*) FROM kept_person
    UNION ALL SELECT 'vehicle_year', count(*) - count(year_manufactured), count(*)
        FROM involved_vehicle
)
