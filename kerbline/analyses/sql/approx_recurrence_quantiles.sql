SELECT
    lga_name, count(DISTINCT node_id) AS locations, count(*) AS gaps,
    list(gap ORDER BY gap)[(count(*) + 1) // 2]::INT AS median_gap_days,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INT AS p90_gap_days
FROM (
    SELECT lga_name, node_id,
        crash_date - lag(crash_date) OVER (PARTITION BY node_id ORDER BY crash_date) AS gap
    FROM placed_crash WHERE year <= 2024 AND node_id > 0
)
WHERE gap IS NOT NULL
GROUP BY lga_name
