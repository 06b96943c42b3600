SELECT
    lga_name, dense_rank() OVER (ORDER BY -n)::INT AS rank, n AS crashes,
    round(1000 * n / sum(n) OVER ()) / 10 AS share_of_state_pct, ksi AS ksi_crashes,
    fatal AS fatal_crashes, round(1000 * ksi / n) / 10 AS ksi_share_pct
FROM (
    SELECT lga_name, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal
    FROM placed_crash WHERE year BETWEEN 2020 AND 2024 AND node_id > 0 GROUP BY ALL
)
ORDER BY -n, lga_name
LIMIT 15
