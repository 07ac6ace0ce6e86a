SELECT base_id, run_no, table_id, table_name, field_position, field_id, field_name, field_type,
    linked_table_id, number_precision
FROM fields
