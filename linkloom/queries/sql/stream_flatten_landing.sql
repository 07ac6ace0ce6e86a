SELECT l.run_no, l.table_id, count(r.line_id) FILTER (primary_field IS NOT NULL) AS n_written,
    count(*) - n_written AS n_quarantined, coalesce(sum(cardinality(typed)), 0)::BIGINT AS n_cells
FROM landed l LEFT JOIN declared USING (run_no, table_id) LEFT JOIN records r USING (landed_as, line_id)
WHERE landed_as = 'json' GROUP BY l.run_no, l.table_id
