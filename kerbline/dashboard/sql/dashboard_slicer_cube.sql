SELECT year, lga_name, severity_choice AS severity_code, vehicle_category, count(*) AS crashes,
    count(*) FILTER (is_ksi) AS ksi_crashes, sum(killed)::BIGINT AS persons_killed
FROM (SELECT *, ifnull(severity_code, -1) AS severity_choice FROM placed_crash WHERE year <= 2024)
JOIN (
    SELECT accident_no, vehicle_category FROM involved_vehicle
    UNION SELECT accident_no, NULL FROM valid_crash
) USING (accident_no)
GROUP BY vehicle_category, CUBE (year, lga_name, severity_choice)
