SELECT DISTINCT * EXCLUDE (source_row_number) FROM accident_node
