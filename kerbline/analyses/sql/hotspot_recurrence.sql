SELECT
    node_id, location_label, lga_name, count(*) AS crashes, median(gap) AS median_days_between,
    min(gap)::INT AS shortest_gap_days, max(gap)::INT AS longest_gap_days
FROM (
    SELECT node_id, crash_date - lag(crash_date) OVER (PARTITION BY node_id ORDER BY crash_date) AS gap
    FROM valid_crash WHERE year BETWEEN 2020 AND 2024
)
JOIN location USING (node_id)
GROUP BY node_id, location_label, lga_name
ORDER BY crashes DESC, node_id
LIMIT 10
