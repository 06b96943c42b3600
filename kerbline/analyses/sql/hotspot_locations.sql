SELECT
    node_id, rank() OVER (ORDER BY -n)::INT AS rank, location_label, lga_name, node_type_desc,
    n AS crashes, ksi AS ksi_crashes, fatal AS fatal_crashes, latitude, longitude
FROM (
    SELECT node_id, count(*) AS n, count(*) FILTER (is_ksi) AS ksi,
        count(*) FILTER (is_fatal) AS fatal
    FROM valid_crash WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
)
JOIN location USING (node_id)
ORDER BY -n, -ksi, node_id
LIMIT 20
