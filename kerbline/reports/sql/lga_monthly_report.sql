SELECT *, (ksi_crashes - prev_ksi_crashes) / nullif(prev_ksi_crashes, 0) AS ksi_change
FROM (
    SELECT
        line.lga_name, report_year, month_number,
        if(month_number = 13, 'Year', strftime(make_date(2000, least(month_number, 12), 1), '%b'))
            AS month_name,
        count(*) FILTER (year = report_year) AS crashes,
        count(*) FILTER (year = report_year AND is_ksi) AS ksi_crashes,
        sum(if(year = report_year, killed, 0))::BIGINT AS persons_killed,
        count(*) FILTER (year + 1 = report_year) AS prev_crashes,
        count(*) FILTER (year + 1 = report_year AND is_ksi) AS prev_ksi_crashes
    FROM (SELECT *, unnest(range(1, 14))::INT AS month_number FROM area_report) AS line
    LEFT JOIN (SELECT *, unnest([month(crash_date), 13]) AS counts_in FROM placed_crash)
        ON current_lga = line.lga_name AND counts_in = month_number
    GROUP BY line.lga_name, report_year, month_number
)
