WITH counted AS (
    SELECT *, count(*) OVER () AS state_n, count(*) FILTER (is_ksi) OVER () AS state_ksi,
        count(node_id) OVER (PARTITION BY lga_name, dtp_region) AS in_region
    FROM placed_crash WHERE year <= 2024
),
area AS (
    SELECT lga_name, state_n, state_ksi, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        first(dtp_region ORDER BY -in_region, dtp_region) AS main_region
    FROM counted WHERE node_id > 0 GROUP BY ALL
)
SELECT
    lga_name, main_region AS dtp_region, n AS crashes, ksi AS ksi_crashes,
    round(1000 * ksi / n) / 10 AS ksi_share_pct,
    round(1000 * (ksi * state_n - state_ksi * n) / (n * state_n))::BIGINT / 10 AS pp_above_state
FROM area
WHERE n >= 500
ORDER BY -ksi / n, lga_name
LIMIT 15
