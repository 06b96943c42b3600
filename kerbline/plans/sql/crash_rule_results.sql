SELECT rule_id, action, (SELECT count(*) FROM accident) AS rows_checked, rows_failed
FROM (
    SELECT rule_id, 'reject' AS action, count(source_table) AS rows_failed
    FROM (SELECT unnest(['DQ01', 'DQ02', 'DQ03', 'DQ07', 'DQ30']) AS rule_id)
    LEFT JOIN rejection USING (rule_id)
    GROUP BY rule_id
    UNION ALL
    SELECT 'DQ06', 'fix', count(*) FROM read_crash
    WHERE coalesce(day_of_week, '') <> (dayofweek(crash_date) + 1)::VARCHAR
    UNION ALL
    SELECT 'DQ10', 'fix', count(*) FROM accident WHERE speed_zone IN ('777', '888', '999')
    UNION ALL
    SELECT 'DQ29', 'fix', count(*) FROM accident WHERE node_id[1] = '-'
    UNION ALL
    SELECT 'DQ13', 'fix', count(*) FROM accident ANTI JOIN accident_node USING (node_id)
    WHERE node_id[1] <> '-'
)
