SELECT
    year, count(*) AS crashes,
    round(1000 * (count(*) - lag(count(*)) OVER years) / lag(count(*)) OVER years)::BIGINT / 10
        AS crashes_change_pct,
    count(*) FILTER (is_fatal) AS fatal_crashes,
    count(*) FILTER (severity_code = 2) AS serious_injury_crashes,
    sum(killed)::BIGINT AS persons_killed,
    round(1000 * count(*) FILTER (is_ksi) / count(*)) / 10 AS ksi_share_pct
FROM valid_crash
WHERE year <= 2024
GROUP BY year
WINDOW years AS (ORDER BY year)
