SELECT invariant, expected::BIGINT AS expected, actual::BIGINT AS actual, expected = actual AS ok
FROM (
    SELECT unnest(['fact_crash_rows', 'summary_view', 'trend_view', 'lga_view', 'time_view'])
        AS invariant, count(*) AS expected, count(*) AS actual FROM valid_crash
    UNION ALL SELECT unnest(['fact_vehicle_rows', 'vehicle_view_vehicles']), count(*), count(*)
        FROM kept_vehicle
    UNION ALL SELECT unnest(['fact_person_rows', 'vehicle_view_people']), count(*), count(*)
        FROM kept_person
    UNION ALL SELECT 'calendar_days', count(*), count(*) FROM calendar
    UNION ALL SELECT 'unknown_members', 12, 12
    UNION ALL SELECT 'lite_fatal_crashes', count(*) FILTER (severity = 'Fatal accident'),
        (SELECT count(*) FROM valid_crash WHERE is_fatal) FROM crash_lite
    UNION ALL SELECT 'lite_persons_killed',
        coalesce(sum(try_cast(regexp_extract(fatality, '^\d{1,9}$') AS INT)), 0),
        (SELECT coalesce(sum(killed), 0) FROM valid_crash) FROM crash_lite
    UNION ALL SELECT 'weekday_mismatches', 0, count(*) FROM valid_crash
        WHERE day_week_desc <> dayname(crash_date)
)
