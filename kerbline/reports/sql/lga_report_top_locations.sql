SELECT
    r.lga_name, report_year,
    row_number() OVER (PARTITION BY r.lga_name, report_year ORDER BY -n, -ksi, node_id)::INT
        AS position,
    node_id, location_label, n AS crashes, ksi AS ksi_crashes
FROM (
    SELECT current_lga, year, node_id, count(*) AS n, count(*) FILTER (is_ksi) AS ksi
    FROM placed_crash GROUP BY ALL
)
JOIN location USING (node_id)
JOIN area_report AS r ON r.lga_name = current_lga AND report_year = year
WHERE has_coordinates
QUALIFY position <= 5
