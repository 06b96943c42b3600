SELECT
    light_condition_code,
    if(light_condition_code IS NULL, 'Unknown', description) AS light_condition_desc, n AS crashes,
    round(1000 * ksi / n) / 10 AS ksi_share_pct, round(10000 * fatal / n) / 100 AS fatal_share_pct,
    round(1000 * fast / n) / 10 AS in_100_110_zone_pct
FROM (
    SELECT light_condition_code, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal, count(*) FILTER (speed_limit_kmh > 99) AS fast
    FROM valid_crash WHERE year <= 2024 GROUP BY ALL
)
LEFT JOIN code_lookup ON lookup = 'light_condition' AND code = light_condition_code::VARCHAR
