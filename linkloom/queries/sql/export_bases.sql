WITH exports AS (
    SELECT base_id, table_name, run_no, table_id, 'Bases/' || base_id || '/Tables/' || table_name || '.csv' AS file_path
    FROM declared JOIN last_run USING (run_no) WHERE cell_format = 'string' AND NOT is_refused
), added AS (
    SELECT * FROM exports JOIN readable USING (run_no, table_id) ANTI JOIN earlier USING (file_path, record_id)
    WHERE is_first
)
SELECT e.base_id, table_name, record_id, column_name, cell_text
FROM exports e JOIN earlier_cells USING (file_path) WHERE is_first AND cell_text <> ''
UNION ALL
SELECT base_id, table_name, record_id, header, cell_text
FROM added JOIN cells USING (landed_as, line_id, record_id) WHERE header IS NOT NULL AND cell_text <> ''
UNION ALL SELECT base_id, table_name, record_id, 'record_id', record_id FROM added
