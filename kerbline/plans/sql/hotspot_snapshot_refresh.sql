WITH record AS (
    SELECT
        node_id, count(*) AS crashes_all_years,
        count(*) FILTER (is_recent) AS crashes_recent,
        count(*) FILTER (is_recent AND is_ksi) AS ksi_crashes_recent,
        count(*) FILTER (is_recent AND is_fatal) AS fatal_crashes_recent,
        max(crash_date) AS last_crash_date, latest - 4 AS recent_from_year, latest AS recent_to_year
    FROM (
        SELECT *, latest - year BETWEEN 0 AND 4 AS is_recent
        FROM (SELECT *, (SELECT max(year) FROM complete_year) AS latest FROM valid_crash)
    )
    GROUP BY node_id, latest
)
SELECT
    node_id, location_label, lga_name, dtp_region, node_type_desc, latitude, longitude,
    record.* EXCLUDE (node_id),
    rank() OVER (ORDER BY (crashes_recent, ksi_crashes_recent) DESC) AS state_rank_recent,
    rank() OVER (PARTITION BY lga_name ORDER BY (crashes_recent, ksi_crashes_recent) DESC)
        AS lga_rank_recent
FROM location JOIN record USING (node_id)
