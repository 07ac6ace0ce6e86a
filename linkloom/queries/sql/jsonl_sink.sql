SELECT * EXCLUDE (loaded_at, actors, genres, owners),
    to_json(actors)::VARCHAR AS actors, to_json(genres)::VARCHAR AS genres, to_json(owners)::VARCHAR AS owners
FROM warehouse_movies
