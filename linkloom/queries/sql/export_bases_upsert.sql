WITH exports AS (
    SELECT base_id, table_name, run_no, table_id, 'Bases/' || base_id || '/Tables/' || table_name || '.csv' AS file_path
    FROM declared WHERE cell_format = 'string' AND NOT is_refused
), offers AS (
    SELECT e.base_id, table_name, record_id, column_name, cell_text AS offer, NULL AS run_no
    FROM exports e JOIN earlier_cells USING (file_path) WHERE is_first AND cell_text IS NOT NULL
    UNION ALL
    SELECT base_id, table_name, record_id, header, cell_text, run_no
    FROM exports JOIN cells USING (run_no, table_id) WHERE is_first AND header IS NOT NULL
    UNION ALL
    SELECT base_id, table_name, record_id, 'record_id', record_id, run_no
    FROM exports JOIN readable USING (run_no, table_id)
)
SELECT base_id, table_name, record_id, column_name, first(offer ORDER BY run_no DESC NULLS LAST) AS cell_text
FROM offers GROUP BY ALL HAVING cell_text <> ''
