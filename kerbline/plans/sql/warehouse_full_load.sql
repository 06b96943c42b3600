SELECT *, NOT EXISTS (FROM constrained_row WHERE violates AND is_kept) AS published
FROM (
    SELECT 'staging' AS layer, table_name, row_count FROM raw_table
    UNION ALL SELECT 'audit', 'rejected_record', count(*) FROM rejection
    UNION ALL SELECT 'audit', 'dq_check_result', 39
    UNION ALL SELECT 'core', core_table, core_rows FROM core_count
    UNION ALL SELECT 'analytics', 'fact_' || core_table, core_rows FROM core_count
        WHERE core_table IN ('crash', 'vehicle', 'person')
    UNION ALL SELECT 'analytics', 'dim_location', count(*) + 1 FROM location
    UNION ALL SELECT 'analytics', 'location_hotspots', count(*) FROM location
)
