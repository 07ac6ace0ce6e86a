SELECT table_id, record_id, field_id, newest_name AS field_name, max_by(cell_text, run_no) AS cell_text,
    max(run_no) AS run_no
FROM cells JOIN (SELECT field_id, max_by(field_name, run_no) AS newest_name FROM fields GROUP BY ALL) USING (field_id)
WHERE is_first AND landed_as = 'json' GROUP BY table_id, record_id, field_id, newest_name
