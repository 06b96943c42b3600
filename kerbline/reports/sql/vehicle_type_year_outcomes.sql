SELECT
    year, vehicle_category, vehicle_type AS vehicle_type_code, year < 2025 AS is_complete_year,
    count(is_ksi) AS vehicles_involved, count(*) FILTER (is_ksi) AS vehicles_in_ksi_crash,
    count(*) FILTER (is_fatal) AS vehicles_in_fatal_crash, count(person_id) AS people,
    count(*) FILTER (is_killed) AS people_killed, count(*) FILTER (is_harmed) AS people_ksi
FROM (FROM involved_vehicle UNION ALL BY NAME FROM involved_person)
GROUP BY ALL
