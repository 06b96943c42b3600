SELECT node_id, location_label, lga_name, latitude, longitude, n AS crashes, ksi AS ksi_crashes,
    ksi / n AS ksi_share
FROM (
    SELECT node_id, count(*) AS n, count(*) FILTER (is_ksi) AS ksi
    FROM valid_crash WHERE year <= 2024 GROUP BY ALL
)
JOIN location USING (node_id)
WHERE has_coordinates
QUALIFY rank() OVER (ORDER BY -n) <= 500
