WITH disagreement AS (
    SELECT column_name, string_agg(value, ' / ' ORDER BY value) AS text
    FROM (
        SELECT DISTINCT column_name, accident_no, value
        FROM raw_cell WHERE table_name = 'accident_node' AND accident_no IS NOT NULL
    )
    GROUP BY column_name, accident_no
    HAVING count(*) > 1
)
SELECT
    column_name, ifnull(sum(n), 0)::BIGINT AS conflicting_crashes,
    first(text ORDER BY -n, text) AS commonest_conflict,
    ifnull(max(n), 0) AS commonest_conflict_crashes
FROM raw_column
LEFT JOIN (SELECT *, count(*) AS n FROM disagreement GROUP BY ALL) USING (column_name)
WHERE table_name = 'accident_node' AND place > 1
GROUP BY column_name
