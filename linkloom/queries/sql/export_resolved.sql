WITH paths AS (
    SELECT run_no, table_id, 'Tables/' || table_name || '/' || table_id || '.csv' AS file_path
    FROM declared JOIN last_run USING (run_no) WHERE cell_format = 'json'
), offers AS (
    SELECT file_path, record_id, column_name, cell_text AS offer, 0 AS turn
    FROM earlier_cells JOIN paths USING (file_path) WHERE is_first
    UNION ALL SELECT file_path, record_id, header, cell_text, 1 FROM resolved JOIN paths USING (run_no, table_id)
    UNION ALL SELECT file_path, record_id, 'record_id', record_id, 1 FROM newest JOIN paths USING (table_id)
)
SELECT file_path, record_id, column_name, max_by(offer, turn) AS cell_text
FROM offers WHERE offer IS NOT NULL GROUP BY ALL HAVING cell_text <> ''
