SELECT 'crash' AS table_name, rule_id, count(dq_flags) AS rows_checked,
    count(*) FILTER (list_contains(dq_flags, rule_id)) AS rows_failed
FROM (SELECT unnest(['DQ04', 'DQ29', 'DQ08', 'DQ09', 'DQ17', 'DQ18', 'DQ21']) AS rule_id)
LEFT JOIN flagged_crash ON true
GROUP BY rule_id
UNION ALL SELECT 'person', 'DQ19', count(*), count(*) FILTER (lost_vehicle) FROM involved_person
UNION ALL SELECT 'person', 'DQ20', count(*), count(*) FILTER (implausible_vehicle)
    FROM involved_person
UNION ALL SELECT 'node', 'DQ13', count(*), count(*) - count(offer) FROM location
UNION ALL SELECT 'node', 'DQ14', count(*), count(offer) FILTER (NOT has_coordinates) FROM location
UNION ALL SELECT 'node', 'DQ15', count(*), count(*) FILTER (lga_name[1] = '(') FROM location
