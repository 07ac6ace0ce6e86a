WITH sizes AS (
    SELECT table_id, record_id, product(greatest(len(lists[field_name]), 1))::BIGINT AS size
    FROM newest JOIN fields USING (run_no, table_id) GROUP BY ALL
), shapes AS (
    SELECT table_id, regexp_replace(lower(table_name), '[^a-z0-9]', '_', 'g') AS name,
        table_name IN ('Movies', 'Screenings') AS is_fact, count(*) AS n_fields, count(*) FILTER (is_list) AS n_lists,
        count(*) FILTER (is_list OR field_position = 0) AS n_bridged
    FROM fields JOIN last_run USING (run_no) WHERE cell_format = 'json' GROUP BY ALL
), measured AS (
    SELECT shapes.*, count(size) AS n_records, coalesce(sum(size), 0)::BIGINT AS n_combinations
    FROM shapes LEFT JOIN sizes USING (table_id) GROUP BY ALL
)
SELECT name AS table_name, if(is_fact, 'fact', 'dimension') AS table_role,
    (n_fields + 1 - if(is_fact, 0, n_lists))::INT AS n_columns, n_records AS n_rows, n_records AS n_keys
FROM measured
UNION ALL SELECT name || '_join', 'bridge', (n_bridged + 1)::INT, n_combinations, n_records FROM measured WHERE is_fact
