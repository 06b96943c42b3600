SELECT speed_band, surface, n AS crashes, round(1000 * ksi / n) / 10 AS ksi_share_pct,
    round(10000 * fatal / n) / 100 AS fatal_share_pct
FROM (
    SELECT speed_band, surface, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal
    FROM described_crash WHERE year <= 2024 GROUP BY ALL
)
WHERE n >= 100
