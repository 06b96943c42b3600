SELECT
    strftime(start, '%Y-%m') AS year_month, year(start)::INT AS year,
    month(start)::INT AS month_number, start AS month_start,
    start < DATE '2025-01-01' AS is_analysis_period, n AS crashes, fatal AS fatal_crashes,
    ksi - fatal AS serious_injury_crashes, other AS other_injury_crashes, ksi AS ksi_crashes,
    (sum(n) OVER dozen)::BIGINT AS crashes_rolling_12m,
    (sum(ksi) OVER dozen)::BIGINT AS ksi_crashes_rolling_12m,
    row_number() OVER (ORDER BY start) > 11 AS has_full_12m_window
FROM (
    SELECT date_trunc('month', crash_date)::DATE AS start, count(*) AS n,
        count(*) FILTER (is_fatal) AS fatal, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (severity_code = 3) AS other
    FROM valid_crash GROUP BY ALL
)
WINDOW dozen AS (ORDER BY start ROWS 11 PRECEDING)
