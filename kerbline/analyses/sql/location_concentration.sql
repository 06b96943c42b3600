WITH worst_first AS (
    SELECT list(n ORDER BY -n) AS counts
    FROM (SELECT count(*) AS n FROM valid_crash WHERE year <= 2024 AND node_id > 0 GROUP BY node_id)
)
SELECT
    share AS top_pct_of_locations, ceil(len(counts) * share / 100)::BIGINT AS locations,
    list_sum(counts[:locations])::BIGINT AS crashes,
    round(1000 * crashes / list_sum(counts)) / 10 AS share_of_crashes_pct
FROM (SELECT counts, unnest([1, 5, 10, 25]) AS share FROM worst_first WHERE counts IS NOT NULL)
