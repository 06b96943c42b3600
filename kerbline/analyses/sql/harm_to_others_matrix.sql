SELECT
    person_category, counterpart_category, count(DISTINCT accident_no) AS crashes,
    count(*) AS people, count(*) FILTER (is_killed) AS killed,
    count(*) FILTER (is_harmed) AS people_ksi,
    people_ksi / people AS people_ksi_share, 1000 * killed / people AS killed_per_1000
FROM (
    SELECT DISTINCT
        p.accident_no, p.person_id, p.is_killed, p.is_harmed, p.vehicle_category AS person_category,
        coalesce(v.vehicle_category, 'No other vehicle') AS counterpart_category
    FROM involved_person AS p
    LEFT JOIN involved_vehicle AS v
        ON v.accident_no = p.accident_no AND v.vehicle_id IS DISTINCT FROM p.own_vehicle
    WHERE p.year <= 2024
)
GROUP BY person_category, counterpart_category
