SELECT
    accident_no, row_number() OVER (ORDER BY crash_date DESC, accident_no) AS position,
    crash_date AS full_date, hour_label, severity_code, killed AS persons_killed,
    seriously_hurt AS persons_seriously_injured, vehicles AS vehicles_involved
FROM valid_crash
WHERE node_id = 40002
