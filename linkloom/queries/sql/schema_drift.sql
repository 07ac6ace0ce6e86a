WITH counts AS (
    SELECT file_path, column_name AS field_name, kind, true AS is_old, count(*) AS n
    FROM earlier_cells WHERE file_kind = 'ndjson' AND is_first AND kind IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT file_path, field_name, kind, false, count(*)
    FROM cells JOIN last_run USING (run_no) JOIN export_files USING (table_id)
    WHERE file_kind = 'ndjson' AND is_first GROUP BY ALL
)
SELECT file_path, field_name,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
        WHEN old_type <> new_type THEN 'retyped' ELSE 'kept' END AS drift_status,
    * EXCLUDE (file_path, field_name)
FROM (
    SELECT file_path, field_name, first(kind ORDER BY n DESC, kind) FILTER (is_old) AS old_type,
        first(kind ORDER BY n DESC, kind) FILTER (NOT is_old) AS new_type,
        sum(if(is_old, n, 0))::BIGINT AS old_non_null, sum(if(is_old, 0, n))::BIGINT AS new_non_null
    FROM counts WHERE field_name <> 'record_id' GROUP BY ALL
)
