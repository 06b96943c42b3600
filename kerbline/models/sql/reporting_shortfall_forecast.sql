WITH series AS (
    SELECT area, start, count(accident_no) AS n
    FROM (
        SELECT area,
            unnest(generate_series(DATE '2012-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS start
        FROM (SELECT DISTINCT current_lga AS area FROM placed_crash)
    )
    LEFT JOIN placed_crash ON current_lga = area AND date_trunc('month', crash_date) = start
    GROUP BY ALL
),
fitted AS (
    SELECT
        *,
        avg(n) FILTER (year(start) < 2025) OVER (PARTITION BY area, month(start))
            + (year(start) - 2018)
            * regr_slope(n, year(start)) FILTER (year(start) < 2025) OVER (PARTITION BY area) AS fit
    FROM series
)
SELECT
    area AS lga_name, strftime(start, '%Y-%m') AS year_month,
    round(1e6 * greatest(fit, 0))::BIGINT / 1e6 AS expected_crashes, n AS reported_crashes,
    round(1e6 * (greatest(fit, 0) - n))::BIGINT / 1e6 AS shortfall
FROM fitted
WHERE year(start) > 2024
