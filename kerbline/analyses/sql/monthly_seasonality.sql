SELECT
    month_name, season, round(10 * n / days) / 10 AS crashes_per_day,
    round(100 * n * (SELECT count(*) FROM complete_day) / (days * sum(n) OVER ())) / 100
        AS index_vs_average_day,
    round(1000 * ksi / n) / 10 AS ksi_share_pct
FROM (
    SELECT monthname(crash_date) AS month_name, count(*) AS n, count(*) FILTER (is_ksi) AS ksi
    FROM valid_crash WHERE year <= 2024 GROUP BY ALL
)
JOIN (
    SELECT monthname(day) AS month_name, count(*) AS days,
        ['Summer', 'Autumn', 'Winter', 'Spring'][quarter(day + INTERVAL 1 MONTH)] AS season
    FROM complete_day GROUP BY ALL
) USING (month_name)
