WITH pieces AS (
    SELECT run_no, table_id, record_id, field_name, linked_table_id, (p.number - 1)::INT AS link_position,
        if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece) AS shown_name
    FROM snapshots JOIN fields USING (run_no, table_id),
        unnest(regexp_extract_all(texts[field_name] || ', ', '(?s)((?:"[^"]*"|[^"])*?), ', 1))
        WITH ORDINALITY p(piece, number)
    WHERE is_link AND landed_as = 'string' AND texts[field_name] <> ''
)
SELECT p.* EXCLUDE (linked_table_id), count(t.record_id) AS n_matches,
    if(count(t.record_id) = 1, min(t.record_id), NULL) AS target_id
FROM pieces p LEFT JOIN snapshots t ON (t.run_no, t.table_id, t.name) = (p.run_no, linked_table_id, shown_name)
GROUP BY ALL
