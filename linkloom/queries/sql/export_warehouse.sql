WITH archives AS (
    SELECT run_no, table_id, table_name, 'JSON/' || replace(table_name, ' ', '_') || '.json' AS file_path
    FROM declared JOIN last_run USING (run_no) WHERE cell_format = 'json'
), added AS (
    SELECT * FROM archives JOIN readable USING (run_no, table_id) ANTI JOIN earlier USING (file_path, record_id)
    WHERE is_first
)
SELECT regexp_replace(lower(table_name), '[^a-z0-9]', '_', 'g') AS table_name, record_id,
    regexp_replace(lower(column_name), '[^a-z0-9]', '_', 'g') AS column_name, cell_text
FROM (
    SELECT table_name, record_id, column_name, cell_text
    FROM archives JOIN earlier_cells USING (file_path) WHERE is_first AND cell_text IS NOT NULL
    UNION ALL
    SELECT table_name, record_id, field_name, cell_text
    FROM added JOIN cells USING (landed_as, line_id, record_id) WHERE field_type IS NOT NULL
    UNION ALL SELECT table_name, record_id, 'record_id', record_id FROM added
)
