WITH exports AS (
    SELECT *, if(cell_format = 'json', 'Tables/' || table_name || '/' || table_id,
        'Bases/' || base_id || '/Tables/' || table_name) || '.csv' AS file_path
    FROM declared JOIN last_run USING (run_no)
), ids AS (
    SELECT file_path, record_id, true AS is_old FROM earlier
    UNION ALL SELECT file_path, record_id, false FROM exports JOIN readable USING (run_no, table_id)
)
SELECT base_id, table_id, table_name,
    if(file_path IN (SELECT file_path FROM export_files), 'merged', 'created') AS export_action,
    count(DISTINCT record_id) FILTER (is_old) AS rows_before, count(DISTINCT record_id) - rows_before AS rows_added,
    count(DISTINCT record_id) AS rows_total
FROM exports LEFT JOIN ids USING (file_path) WHERE NOT is_refused GROUP BY base_id, table_id, table_name, file_path
UNION ALL SELECT base_id, table_id, table_name, 'refused', NULL, NULL, NULL FROM exports WHERE is_refused
