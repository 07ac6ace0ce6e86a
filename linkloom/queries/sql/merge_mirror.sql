SELECT n.* EXCLUDE (box_office), shelf, box_office, false AS is_deleted
FROM new_movies n LEFT JOIN old_movies USING (record_id)
UNION ALL
SELECT *, NULL, record_id NOT IN (
    SELECT record_id FROM landed JOIN last_run USING (run_no) JOIN table_names USING (table_id)
    WHERE table_name = 'Movies'
)
FROM old_movies ANTI JOIN new_movies USING (record_id)
