SELECT run_no, record_id, texts['Title'] AS title, studio_id, actor_id, director_id, prequel_id, premiere_id, genre,
    owner ->> 'id' AS owner_id, poster ->> 'id' AS poster_id, studio_country
FROM snapshots
LEFT JOIN unnest(lists['Studio']) a(studio_id) ON true
LEFT JOIN unnest(lists['Actors']) b(actor_id) ON true
LEFT JOIN unnest(lists['Director(s)']) c(director_id) ON true
LEFT JOIN unnest(lists['Sequel Of']) d(prequel_id) ON true
LEFT JOIN unnest(lists['Premiere']) e(premiere_id) ON true
LEFT JOIN unnest(lists['Genres']) f(genre) ON true
LEFT JOIN unnest(lists['Owners']) g(owner) ON true
LEFT JOIN unnest(lists['Posters']) h(poster) ON true
LEFT JOIN unnest(lists['Studio Country']) i(studio_country) ON true
WHERE table_name = 'Movies'
