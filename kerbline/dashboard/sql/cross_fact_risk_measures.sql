SELECT
    factor, member, count(DISTINCT accident_no) AS crashes, count(is_killed) AS people_involved,
    count(*) FILTER (is_killed) AS people_killed, count(*) FILTER (is_harmed) AS people_ksi,
    people_ksi / nullif(people_involved, 0) AS people_ksi_share,
    1000 * people_killed / nullif(people_involved, 0) AS killed_per_1000,
    count(is_ksi) AS vehicles_involved,
    count(*) FILTER (is_ksi) / nullif(vehicles_involved, 0) AS vehicles_in_ksi_share
FROM (
    SELECT accident_no, unnest(['weather', 'surface', 'speed_band', 'time_band']) AS factor,
        unnest([weather, surface, speed_band, time_band]) AS member
    FROM described_crash WHERE year <= 2024
)
LEFT JOIN (
    SELECT accident_no, is_killed, is_harmed FROM involved_person
    UNION ALL BY NAME SELECT accident_no, is_ksi FROM involved_vehicle
) USING (accident_no)
GROUP BY factor, member
