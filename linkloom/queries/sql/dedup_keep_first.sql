SELECT record_id, row_id, loaded_at, title, status, budget, notes, count(*) OVER (PARTITION BY record_id) AS n_copies
FROM warehouse_movies QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at, row_id) = 1
