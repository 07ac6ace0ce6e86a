SELECT * FROM old_movies
UNION ALL BY NAME
SELECT * FROM new_movies ANTI JOIN old_movies USING (record_id)
