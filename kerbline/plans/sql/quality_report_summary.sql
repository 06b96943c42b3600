SELECT 'total_crash_records' AS measure, count(*) AS row_count FROM accident
UNION ALL SELECT 'valid_crash_records', count(*) FROM valid_crash
UNION ALL SELECT 'rejected_crash_records', count(*) FROM read_crash WHERE NOT is_sound OR copies > 1
UNION ALL SELECT 'rejected_records_all_files', count(*) FROM rejection
UNION ALL SELECT 'duplicate_node_rows', row_count - distinct_rows FROM raw_table
    WHERE table_name = 'accident_node'
UNION ALL SELECT 'duplicate_keys', count(*) FROM rejection WHERE rule_id IN ('DQ01', 'DQ27')
UNION ALL SELECT 'invalid_coordinates', count(*) FROM raw_position WHERE is_invalid
UNION ALL SELECT 'unknown_location_crashes', count(*) FROM valid_crash WHERE node_number < 1
UNION ALL SELECT 'flagged_crashes', count(*) FROM flagged_crash WHERE len(dq_flags) > 0
