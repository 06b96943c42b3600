SELECT
    hour, time_band, n AS crashes, round(1000 * n / sum(n) OVER ()) / 10 AS share_pct,
    rank() OVER (ORDER BY -n)::INT AS volume_rank, round(1000 * ksi / n) / 10 AS ksi_share_pct,
    rank() OVER (ORDER BY -ksi / n)::INT AS severity_rank
FROM (
    SELECT hour, time_band, count(*) AS n, count(*) FILTER (is_ksi) AS ksi
    FROM valid_crash WHERE year <= 2024 GROUP BY ALL
)
