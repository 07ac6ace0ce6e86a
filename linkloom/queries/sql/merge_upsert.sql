SELECT record_id, coalesce(n.title, o.title) AS title, coalesce(n.status, o.status) AS status,
    coalesce(n.budget, o.budget) AS budget, coalesce(n.approved, o.approved) AS approved,
    coalesce(n.genres, o.genres) AS genres, shelf, box_office
FROM old_movies o FULL JOIN new_movies n USING (record_id)
