SELECT run_no, table_id, record_id, field_name, link_position, target_id, target_found, target_name FROM edges
