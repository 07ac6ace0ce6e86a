SELECT base_id, run_no, table_id, field_name, header AS column_name,
    header = 'record_id' OR count(*) OVER (PARTITION BY run_no, table_id, header) > 1 AS collides,
    coalesce(n, 0) AS n_cells
FROM fields LEFT JOIN (SELECT run_no, table_id, field_name, count(*) AS n FROM cells GROUP BY ALL)
USING (run_no, table_id, field_name)
