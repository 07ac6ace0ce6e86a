WITH sizes AS (
    SELECT run_no, table_id, record_id, product(greatest(len(lists[field_name]), 1))::BIGINT AS size
    FROM snapshots JOIN fields USING (run_no, table_id) GROUP BY ALL
)
SELECT run_no, table_id, count(size) AS n_records, coalesce(sum(size), 0)::BIGINT AS bridge_rows,
    max(size) AS largest_size, first(record_id ORDER BY size DESC, record_id) AS largest_record_id
FROM declared LEFT JOIN sizes USING (run_no, table_id) WHERE cell_format = 'json' GROUP BY ALL
