SELECT file_path, record_id, max(run_no) AS last_seen_run, count(DISTINCT e.line_id) AS n_lines
FROM earlier e LEFT JOIN landed USING (table_id, record_id)
WHERE file_kind = 'csv' GROUP BY ALL HAVING last_seen_run IS DISTINCT FROM (FROM last_run)
