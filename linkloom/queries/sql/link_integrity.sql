SELECT run_no, table_id, field_name, count(DISTINCT s.record_id) AS n_records,
    n_records - count(DISTINCT e.record_id) AS n_unlinked, count(target_id) AS n_links,
    count(*) FILTER (NOT target_found) AS n_dangling,
    count(*) FILTER (target_found AND target_name IS NULL) AS n_unnamed,
    n_links - count(DISTINCT (e.record_id, target_id)) FILTER (target_id IS NOT NULL) AS n_repeated
FROM fields LEFT JOIN snapshots s USING (run_no, table_id)
LEFT JOIN edges e USING (run_no, table_id, record_id, field_name)
WHERE is_link AND cell_format = 'json' GROUP BY run_no, table_id, field_name
