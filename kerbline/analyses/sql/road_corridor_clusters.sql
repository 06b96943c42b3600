WITH RECURSIVE
spot AS (
    SELECT node_id, road, radians(latitude) AS y, radians(longitude) AS x, count(*) AS n,
        count(*) FILTER (is_ksi) AS ksi
    FROM location JOIN valid_crash USING (node_id)
    WHERE has_coordinates AND road_name IS NOT NULL AND year BETWEEN 2020 AND 2024
    GROUP BY ALL
),
link AS (
    SELECT a.node_id AS here, b.node_id AS there
    FROM spot AS a JOIN spot AS b USING (road)
    WHERE 2 * 6371000 * asin(sqrt(
        sin((a.y - b.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ^ 2)) <= 500
),
reached (node_id, origin) AS (
    SELECT here, here FROM link GROUP BY here HAVING here = min(there)
    UNION
    SELECT there, origin FROM reached JOIN link ON here = node_id
)
SELECT
    node_id, road, corridor_id, count(*) OVER corridor AS corridor_locations,
    (sum(n) OVER corridor)::BIGINT AS corridor_crashes,
    (sum(ksi) OVER corridor)::BIGINT AS corridor_ksi_crashes
FROM spot JOIN (SELECT node_id, min(origin) AS corridor_id FROM reached GROUP BY ALL) USING (node_id)
WINDOW corridor AS (PARTITION BY corridor_id)
