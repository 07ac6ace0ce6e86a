WITH expected AS (
    SELECT e.run_no, e.table_id, e.record_id, lookup.field_name,
        string_agg(c.cell_json, ',' ORDER BY link_position) AS found
    FROM edges e JOIN fields link USING (run_no, table_id, field_name)
    JOIN fields lookup ON (lookup.run_no, lookup.options ->> 'recordLinkFieldId') = (link.run_no, link.field_id)
    JOIN cells c ON (c.run_no, c.record_id, c.field_id)
        = (e.run_no, e.target_id, lookup.options ->> 'fieldIdInLinkedTable')
    WHERE c.is_first GROUP BY ALL
)
SELECT run_no, table_id, record_id, field_name, coalesce(typed[field_name], '[]') AS stored_list,
    concat('[', found, ']') AS expected_list
FROM snapshots JOIN fields USING (run_no, table_id) LEFT JOIN expected USING (run_no, table_id, record_id, field_name)
WHERE field_type = 'multipleLookupValues' AND landed_as = 'json' AND stored_list <> expected_list
