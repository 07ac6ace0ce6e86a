SELECT DISTINCT e.run_no, e.table_id, e.record_id, e.field_name, e.target_id,
    if(e.target_found, 'missing_inverse', 'missing_target') AS problem
FROM edges e JOIN fields f USING (run_no, table_id, field_name)
JOIN fields i ON (i.run_no, i.table_id, i.field_id) = (f.run_no, f.linked_table_id, f.options ->> 'inverseLinkFieldId')
ANTI JOIN edges back ON (back.run_no, back.table_id, back.field_name, back.record_id, back.target_id)
    = (i.run_no, i.table_id, i.field_name, e.target_id, e.record_id)
