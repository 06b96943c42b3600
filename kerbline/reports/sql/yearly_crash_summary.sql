WITH yearly AS (
    SELECT
        year, year < 2025 AS is_complete_year, count(*) AS crashes,
        count(*) FILTER (is_fatal) AS fatal_crashes,
        count(*) FILTER (severity_code = 2) AS serious_injury_crashes,
        count(*) FILTER (is_ksi) AS ksi_crashes, sum(killed)::BIGINT AS persons_killed,
        sum(seriously_hurt)::BIGINT AS persons_seriously_injured
    FROM valid_crash GROUP BY year
),
worst AS (
    SELECT year, first(lga_name ORDER BY -ksi, lga_name) AS area, max(ksi) AS most
    FROM (
        SELECT year, lga_name, count(*) FILTER (is_ksi) AS ksi
        FROM placed_crash WHERE node_id > 0 GROUP BY ALL
    )
    GROUP BY year
)
SELECT
    y.*, round(1000 * y.ksi_crashes / y.crashes) / 10 AS ksi_share_pct,
    round(1000 * (y.crashes - e.crashes) / e.crashes)::BIGINT / 10 AS crashes_yoy_pct,
    round(1000 * (y.ksi_crashes - e.ksi_crashes) / nullif(e.ksi_crashes, 0))::BIGINT / 10
        AS ksi_yoy_pct,
    area AS top_ksi_lga, most AS top_ksi_lga_crashes
FROM yearly AS y
JOIN (SELECT year, lag(year) OVER (ORDER BY year) AS earlier FROM yearly) AS step USING (year)
LEFT JOIN worst USING (year)
LEFT JOIN yearly AS e ON e.year = earlier AND y.is_complete_year
