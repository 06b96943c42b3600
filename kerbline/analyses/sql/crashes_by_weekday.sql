SELECT
    day_name, n AS crashes, round(10 * n / days) / 10 AS crashes_per_day,
    round(10 * ksi / days) / 10 AS ksi_crashes_per_day, round(1000 * ksi / n) / 10 AS ksi_share_pct,
    round(10000 * fatal / n) / 100 AS fatal_share_pct
FROM (
    SELECT dayname(crash_date) AS day_name, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal
    FROM valid_crash WHERE year <= 2024 GROUP BY ALL
)
JOIN (SELECT dayname(day) AS day_name, count(*) AS days FROM complete_day GROUP BY ALL)
    USING (day_name)
