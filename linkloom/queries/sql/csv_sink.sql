SELECT row_id, record_id, nullif(title, '') AS title, release_year, nullif(status, '') AS status, budget,
    release_date, last_review, approved, nullif(notes, '') AS notes, nullif(shelf, '') AS shelf,
    to_json(actors)::VARCHAR AS actors, to_json(genres)::VARCHAR AS genres, to_json(owners)::VARCHAR AS owners
FROM warehouse_movies
