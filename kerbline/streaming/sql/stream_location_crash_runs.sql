WITH occurrence AS (
    SELECT *, crash_date - lag(crash_date) OVER (PARTITION BY node_id ORDER BY crash_date) AS gap
    FROM (
        SELECT DISTINCT accident_no, node_number AS node_id, crash_date
        FROM read_crash WHERE is_sound AND node_number > 0
    )
)
SELECT node_id, min(crash_date) AS first_date, max(crash_date) AS last_date, count(*) AS crashes
FROM (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY node_id ORDER BY crash_date) AS breaks
    FROM occurrence
)
GROUP BY node_id, breaks
HAVING count(*) > 2
