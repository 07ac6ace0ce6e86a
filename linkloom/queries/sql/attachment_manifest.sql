SELECT attachment_id, newest_file ->> 'filename' AS file_name, (newest_file ->> 'size')::BIGINT AS file_size,
    newest_file ->> 'type' AS media_type, newest_file ->> 'url' AS file_url, n_records, first_run, last_run
FROM (
    SELECT f.value ->> 'id' AS attachment_id,
        first(f.value ORDER BY run_no DESC, line_id, field_position, f.key::INT) AS newest_file,
        count(DISTINCT (table_id, record_id)) AS n_records, min(run_no) AS first_run, max(run_no) AS last_run
    FROM cells, json_each(cell_json) f WHERE field_type = 'multipleAttachments' AND fits AND is_first GROUP BY 1
) WHERE attachment_id IS NOT NULL
