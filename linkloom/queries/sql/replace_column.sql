SELECT row_id, record_id, title, cell_text AS actors, status
FROM warehouse_movies JOIN resolved USING (record_id) JOIN last_run USING (run_no)
WHERE table_name = 'Movies' AND field_name = 'Actors'
