SELECT DISTINCT
    dense_rank() OVER (ORDER BY speed_zone)::INT AS speed_zone_key, speed_zone AS speed_zone_code,
    if(speed_limit_kmh IS NULL, 'Special code ' || speed_zone, speed_limit_kmh || ' km/h')
        AS speed_zone_desc,
    speed_limit_kmh, speed_band, speed_band_sort
FROM valid_crash
WHERE speed_zone IS NOT NULL
UNION ALL BY NAME
SELECT -1 AS speed_zone_key, 'Unknown' AS speed_zone_desc, 'Special code / unknown' AS speed_band,
    5 AS speed_band_sort
