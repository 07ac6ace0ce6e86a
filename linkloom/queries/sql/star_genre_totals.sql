WITH totals AS (
    SELECT run_no, studio_id, genre, count(*) AS n_movies,
        len(list_distinct(flatten(list(lists['Actors'])))) AS n_actors,
        coalesce(sum(typed['Budget']::DECIMAL(38, 2)), 0) AS total_budget
    FROM snapshots, unnest(list_distinct(lists['Studio'])) s(studio_id), unnest(list_distinct(lists['Genres'])) g(genre)
    WHERE table_name = 'Movies' GROUP BY ALL
)
SELECT t.run_no, studio_id, genre, s.name AS studio_name, n_movies, n_actors, total_budget
FROM totals t LEFT JOIN snapshots s ON (s.run_no, s.table_name, s.record_id) = (t.run_no, 'Studios', studio_id)
