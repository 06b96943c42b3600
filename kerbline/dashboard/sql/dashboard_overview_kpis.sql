WITH selected AS (
    SELECT *, (SELECT max(year) FROM complete_year) AS latest
    FROM placed_crash
    JOIN (
        SELECT accident_no, vehicle_category FROM involved_vehicle
        UNION SELECT accident_no, 'All' FROM valid_crash
    ) USING (accident_no)
    WHERE year <= 2024
),
worst AS (
    SELECT vehicle_category, string_agg(lga_name, ', ' ORDER BY lga_name) AS most_affected_lga,
        max(ksi) AS most_affected_lga_ksi_crashes
    FROM (
        SELECT vehicle_category, lga_name, count(*) AS ksi
        FROM selected WHERE is_ksi AND lga_name <> 'Unknown'
        GROUP BY vehicle_category, lga_name
        QUALIFY rank() OVER (PARTITION BY vehicle_category ORDER BY ksi DESC) = 1
    )
    GROUP BY vehicle_category
),
total AS (
    SELECT
        vehicle_category, count(*) AS total_crashes, count(*) FILTER (is_fatal) AS fatal_crashes,
        count(*) FILTER (severity_code = 2) AS serious_injury_crashes,
        count(*) FILTER (is_ksi) AS ksi_crashes, sum(killed)::BIGINT AS persons_killed,
        ksi_crashes / total_crashes AS ksi_share, fatal_crashes / total_crashes AS fatal_share,
        total_crashes / (SELECT count(*) FROM complete_day) AS crashes_per_day,
        (count(*) FILTER (year = latest) - count(*) FILTER (year + 1 = latest))
            / nullif(count(*) FILTER (year + 1 = latest), 0) AS crashes_yoy,
        printf('%d vs %d', latest, latest - 1) AS yoy_label
    FROM selected GROUP BY vehicle_category, latest
)
FROM total LEFT JOIN worst USING (vehicle_category)
