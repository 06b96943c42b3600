SELECT
    day_type, time_band, n AS crashes,
    round(1000 * n / sum(n) OVER (PARTITION BY day_type)) / 10 AS share_of_day_type_pct,
    round(1000 * ksi / n) / 10 AS ksi_share_pct
FROM (
    SELECT day_type, time_band, count(*) AS n, count(*) FILTER (is_ksi) AS ksi
    FROM valid_crash WHERE year <= 2024 GROUP BY ALL
)
