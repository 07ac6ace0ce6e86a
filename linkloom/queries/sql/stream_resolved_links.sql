WITH movies AS (
    SELECT record_id, jsons['Title'] ->> '$' AS title,
        if(list_has_all(['VARCHAR'], json_type(jsons['Actors'], '$[*]')), jsons['Actors'] ->> '$[*]', []) AS ids
    FROM current_records WHERE table_name = 'Movies'
), casts AS (
    SELECT m.record_id, string_agg(coalesce(p.jsons['Name'], 'null'), ',' ORDER BY number) AS names
    FROM (SELECT record_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS number FROM movies) m
    LEFT JOIN current_records p ON p.table_name = 'People' AND p.record_id = m.id GROUP BY m.record_id
)
SELECT record_id, title, concat('[', names, ']') AS actors FROM movies LEFT JOIN casts USING (record_id)
