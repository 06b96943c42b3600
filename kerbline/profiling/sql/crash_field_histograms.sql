SELECT *, count(*) AS row_count
FROM (
    SELECT 'weekday_code' AS profile, day_of_week AS bucket, day_week_desc AS sub_bucket FROM accident
    UNION ALL SELECT 'id_year_offset', (try_cast(accident_no[2:5] AS INT) - year(crash_date))::VARCHAR,
        NULL FROM read_crash WHERE well_numbered AND crash_date IS NOT NULL
    UNION ALL SELECT 'minute', crash_time[4:5], NULL FROM read_crash WHERE crash_time IS NOT NULL
    UNION ALL SELECT 'month', accident_date[:7], NULL FROM read_crash WHERE crash_date IS NOT NULL
)
GROUP BY ALL
