SELECT
    ifnull(age, 'Unknown') AS age_group, if(age IS NULL, 999, age_sort) AS age_group_sort,
    n AS people, round(1000 * n / sum(n) OVER ()) / 10 AS share_pct, killed,
    round(1000 * ksi / n) / 10 AS ksi_pct
FROM (
    SELECT age_group AS age, age_sort, count(*) AS n, count(*) FILTER (is_harmed) AS ksi,
        count(*) FILTER (is_killed) AS killed
    FROM involved_person WHERE year <= 2024 GROUP BY ALL
)
