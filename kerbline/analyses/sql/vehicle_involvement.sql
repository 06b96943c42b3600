SELECT
    vehicle_category, n AS vehicles_involved, round(1000 * n / sum(n) OVER ()) / 10 AS share_pct,
    round(1000 * ksi / n) / 10 AS in_ksi_crash_pct,
    round(10000 * fatal / n) / 10 AS in_fatal_crash_per_1000,
    rank() OVER (ORDER BY -ksi / n)::INT AS ksi_rank
FROM (
    SELECT vehicle_category, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal
    FROM involved_vehicle WHERE year <= 2024 GROUP BY ALL
)
WHERE n >= 100
