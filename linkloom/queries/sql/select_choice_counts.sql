SELECT run_no, table_id, field_name, choice, bool_or(record_id IS NULL) AS is_declared,
    count(DISTINCT record_id) AS n_records
FROM (
    SELECT run_no, table_id, field_name, NULL AS record_id, unnest(options ->> '$.choices[*].name') AS choice
    FROM fields WHERE cell_format = 'json' AND field_type IN ('singleSelect', 'multipleSelects')
    UNION ALL
    SELECT run_no, table_id, field_name, record_id, unnest(if(kind = 'array', cell_json ->> '$[*]', [cell_text]))
    FROM cells WHERE landed_as = 'json' AND field_type IN ('singleSelect', 'multipleSelects') AND fits AND is_first
)
GROUP BY run_no, table_id, field_name, choice
