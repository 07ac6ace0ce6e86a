WITH studios AS (
    SELECT run_no, table_id AS linked_table_id, record_id AS target_id, nullif(cell_text[2:-2], '') AS names
    FROM resolved WHERE field_name = 'Studio'
), shown AS (
    SELECT run_no, table_id, record_id, string_agg(coalesce(target_json, 'null'), ',' ORDER BY link_position) AS titles,
        string_agg(names, ',' ORDER BY link_position) AS names
    FROM edges LEFT JOIN studios USING (run_no, linked_table_id, target_id) WHERE field_name = 'Movie' GROUP BY ALL
)
SELECT run_no, record_id, concat('[', titles, ']') AS movie_titles, concat('[', names, ']') AS studio_names
FROM snapshots LEFT JOIN shown USING (run_no, table_id, record_id) WHERE table_name = 'Screenings'
