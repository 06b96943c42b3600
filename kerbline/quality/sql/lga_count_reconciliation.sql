SELECT lga_name, warehouse_crashes, source_crashes,
    (warehouse_crashes = source_crashes) IS TRUE AS matches
FROM (SELECT lga_name, count(*) AS warehouse_crashes FROM placed_crash GROUP BY ALL)
FULL JOIN (
    SELECT ifnull(lga_name, 'Unknown') AS lga_name, count(*) AS source_crashes
    FROM crash_lite GROUP BY ALL
) USING (lga_name)
