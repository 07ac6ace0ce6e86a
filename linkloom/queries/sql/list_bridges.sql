SELECT run_no, table_id, record_id, field_name, e.key::INT AS element_position,
    e.value ->> if(e.type = 'OBJECT', '$.id', '$') AS element
FROM cells, json_each(cell_json) e WHERE landed_as = 'json' AND is_first AND fits AND kind = 'array'
