WITH entered AS (
    SELECT 'Tables/' || table_id || '.csv' AS file_path, record_id, landed_as, line_id
    FROM readable JOIN declared USING (run_no, table_id) WHERE landed_as = 'string' AND NOT is_refused
    QUALIFY row_number() OVER (PARTITION BY table_id, record_id ORDER BY run_no, line_id) = 1
)
SELECT file_path, record_id, header AS column_name, cell_text
FROM entered JOIN cells USING (landed_as, line_id, record_id) WHERE header IS NOT NULL AND cell_text <> ''
UNION ALL SELECT file_path, record_id, 'record_id', record_id FROM entered
