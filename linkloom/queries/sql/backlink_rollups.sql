WITH credits AS (
    SELECT run_no, unnest(list_distinct(list_concat(lists['Actors'], lists['Director(s)']))) AS record_id, lists, typed
    FROM snapshots WHERE table_name = 'Movies'
)
SELECT run_no, record_id, count(c.record_id) AS n_movies,
    count(*) FILTER (list_contains(c.lists['Actors'], record_id)) AS n_acted,
    count(*) FILTER (list_contains(c.lists['Director(s)'], record_id)) AS n_directed,
    min(c.typed['Release Date']::DATE) AS first_release, max(c.typed['Release Date']::DATE) AS last_release,
    coalesce(sum(c.typed['Box Office']::DECIMAL(38, 2)), 0) AS total_box_office
FROM snapshots LEFT JOIN credits c USING (run_no, record_id) WHERE table_name = 'People' GROUP BY run_no, record_id
