SELECT left(accident_date, 7) AS year_month, count(*) AS crashes,
    count(*) FILTER (is_ksi) AS ksi_crashes
FROM placed_crash
WHERE lga_name = 'KELVARRA' AND year = 2024
GROUP BY ALL
