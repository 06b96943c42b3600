WITH cell AS (
    SELECT day_name, heading, count(*) / days AS rate
    FROM (
        SELECT dayname(crash_date) AS day_name,
            unnest([printf('hour_%02d', hour), 'all_hours']) AS heading
        FROM valid_crash WHERE year <= 2024
    )
    JOIN (SELECT dayname(day) AS day_name, count(*) AS days FROM complete_day GROUP BY ALL)
        USING (day_name)
    GROUP BY day_name, heading, days
)
PIVOT cell ON heading IN (
    'hour_00', 'hour_01', 'hour_02', 'hour_03', 'hour_04', 'hour_05', 'hour_06', 'hour_07',
    'hour_08', 'hour_09', 'hour_10', 'hour_11', 'hour_12', 'hour_13', 'hour_14', 'hour_15',
    'hour_16', 'hour_17', 'hour_18', 'hour_19', 'hour_20', 'hour_21', 'hour_22', 'hour_23',
    'all_hours'
) USING max(rate)
