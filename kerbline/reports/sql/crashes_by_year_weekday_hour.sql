SELECT
    year, isodow(crash_date)::INT AS day_of_week_number, hour, year < 2025 AS is_complete_year,
    dayname(crash_date) AS day_name, day_type = 'Weekend' AS is_weekend, hour_label, time_band,
    time_band_sort, count(*) AS crashes, count(*) FILTER (is_ksi) AS ksi_crashes,
    count(*) FILTER (is_fatal) AS fatal_crashes, alike::INT AS weekdays_in_year
FROM valid_crash
JOIN (SELECT day, count(*) OVER (PARTITION BY year(day), isodow(day)) AS alike FROM calendar)
    ON day = crash_date
GROUP BY ALL
