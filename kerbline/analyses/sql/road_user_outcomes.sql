SELECT
    road_user AS road_user_type_desc, n AS people,
    round(1000 * n / sum(n) OVER ()) / 10 AS share_of_people_pct, killed,
    round(1000 * killed / nullif(sum(killed) OVER (), 0)) / 10 AS share_of_deaths_pct,
    round(10000 * killed / n) / 10 AS killed_per_1000, round(1000 * ksi / n) / 10 AS ksi_pct,
    rank() OVER (ORDER BY -ksi / n)::INT AS ksi_rank
FROM (
    SELECT ifnull(road_user_type_desc, 'Unknown') AS road_user, count(*) AS n,
        count(*) FILTER (is_harmed) AS ksi, count(*) FILTER (is_killed) AS killed
    FROM involved_person WHERE year <= 2024 GROUP BY ALL
)
