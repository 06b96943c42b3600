SELECT node_id, location_label, lga_name, count(*) AS crashes
FROM location JOIN valid_crash USING (node_id)
WHERE starts_with(lower(road), 'quill')
GROUP BY ALL
ORDER BY crashes DESC, node_id
LIMIT 20
