SELECT
    if(crash_date IS NULL, 'unknown', accident_date[:7]) AS year_month, count(*) AS rows_seen,
    count(*) FILTER (NOT is_sound) AS rows_quarantined, count(*) FILTER (is_sound) AS rows_accepted,
    count(*) FILTER (is_sound AND severity_code = 1) AS fatal_rows,
    count(*) FILTER (is_sound AND severity_code IN (1, 2)) AS ksi_rows,
    ifnull(sum(killed) FILTER (is_sound), 0)::BIGINT AS persons_killed
FROM read_crash
GROUP BY ALL
