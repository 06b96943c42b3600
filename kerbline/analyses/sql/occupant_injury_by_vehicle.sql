SELECT
    vehicle_category, n AS people, killed, ksi AS killed_or_seriously_injured,
    round(1000 * ksi / n) / 10 AS ksi_pct, rank() OVER (ORDER BY -ksi / n)::INT AS ksi_rank
FROM (
    SELECT vehicle_category, count(*) AS n, count(*) FILTER (is_harmed) AS ksi,
        count(*) FILTER (is_killed) AS killed
    FROM involved_person WHERE year <= 2024 GROUP BY ALL
)
WHERE n >= 100
