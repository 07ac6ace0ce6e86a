SELECT record_id, title, actor_id, genre
FROM (
    SELECT record_id, jsons['Title'] ->> '$' AS title,
        if(list_has_all(['VARCHAR'], json_type(jsons['Actors'], '$[*]')), jsons['Actors'] ->> '$[*]', []) AS actors,
        if(list_has_all(['VARCHAR'], json_type(jsons['Genres'], '$[*]')), jsons['Genres'] ->> '$[*]', []) AS genres
    FROM current_records WHERE table_name = 'Movies'
)
LEFT JOIN unnest(actors) a(actor_id) ON true LEFT JOIN unnest(genres) g(genre) ON true
