SELECT accident_no, crash_date, crash_time, killed AS persons_killed, recorded_lga AS lga_name,
    speed_limit_kmh
FROM valid_crash LEFT JOIN location USING (node_id)
WHERE is_fatal
ORDER BY (crash_date, crash_time) DESC, accident_no
LIMIT 50
