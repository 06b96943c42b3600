WITH per_crash AS (
    SELECT source_table AS table_name, count(*) AS n,
        if(count(*) > 1, ifnull(string_agg(description, ' + ' ORDER BY description), ''), NULL) AS text
    FROM condition_row WHERE accident_no IS NOT NULL GROUP BY source_table, accident_no
)
SELECT
    table_name, count(n) AS crashes, count(text) AS crashes_with_several,
    ifnull(max(n), 0) AS max_values_per_crash,
    first(text ORDER BY -alike, text) AS commonest_combination,
    ifnull(max(alike), 0) AS commonest_combination_crashes
FROM (SELECT unnest(['atmospheric_cond', 'road_surface_cond', 'sub_dca']) AS table_name)
LEFT JOIN (SELECT *, count(text) OVER (PARTITION BY table_name, text) AS alike FROM per_crash)
    USING (table_name)
GROUP BY table_name
