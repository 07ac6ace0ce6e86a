SELECT f.base_id, f.run_no, f.table_id, field_name, field_position = 0 AS is_primary, is_link, is_list,
    field_position > 0 AND NOT is_list AS is_plain, if(is_link, t.primary_field, NULL) AS target_primary
FROM fields f LEFT JOIN declared t ON (t.base_id, t.run_no, t.table_id) = (f.base_id, f.run_no, f.linked_table_id)
