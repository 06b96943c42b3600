WITH vote AS (
    SELECT lga_name, dtp_region, count(*) AS votes
    FROM (SELECT lga_name, dtp_region FROM location UNION ALL SELECT 'Unknown', 'Unknown')
    GROUP BY ALL
),
yearly AS (
    SELECT year, lga_name, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal, sum(killed)::BIGINT AS deaths
    FROM placed_crash GROUP BY ALL
)
SELECT
    year, lga_name, year < 2025 AS is_complete_year,
    (SELECT first(dtp_region ORDER BY -votes, dtp_region) FROM vote
        WHERE vote.lga_name = yearly.lga_name) AS dtp_region,
    n AS crashes, ksi AS ksi_crashes, fatal AS fatal_crashes, deaths AS persons_killed,
    round(1000 * ksi / n) / 10 AS ksi_share_pct,
    round(10000 * n / sum(n) OVER (PARTITION BY year)) / 100 AS share_of_state_pct,
    dense_rank() OVER (PARTITION BY year ORDER BY if(lga_name = 'Unknown', 1, -n))::INT AS crash_rank,
    dense_rank() OVER (PARTITION BY year ORDER BY if(lga_name = 'Unknown', 1, -ksi))::INT AS ksi_rank
FROM yearly
