-- Terms that the statements in this folder share.
WITH
-- Every declared field of every base and run.
fields AS (
    SELECT base_id, run_no, cell_format, t.value ->> 'id' AS table_id, t.value ->> 'name' AS table_name,
        f.key::INT AS field_position, f.value ->> 'id' AS field_id, f.value ->> 'name' AS field_name,
        f.value ->> 'type' AS field_type, f.value -> 'options' AS options,
        options ->> 'linkedTableId' AS linked_table_id, (options ->> 'precision')::INT AS number_precision,
        replace(lower(field_name), ' ', '_') AS header, field_type = 'multipleRecordLinks' AS is_link,
        field_type LIKE 'multiple%' AS is_list
    FROM base_schemas, json_each(schema_json, '$.tables') t, json_each(t.value, '$.fields') f
),
runs AS (
    SELECT run_no, lag(run_no) OVER w AS previous_run, lead(run_no) OVER w AS next_run
    FROM (SELECT DISTINCT run_no FROM base_schemas) WINDOW w AS (ORDER BY run_no)
),
last_run AS (SELECT max(run_no) AS run_no FROM base_schemas),
declared AS (
    SELECT base_id, run_no, cell_format, table_id, table_name, min_by(field_name, field_position) AS primary_field,
        count(DISTINCT header) < count(*) OR bool_or(header = 'record_id') AS is_refused
    FROM fields GROUP BY ALL
),
table_names AS (SELECT table_id, max_by(table_name, run_no) AS table_name FROM declared GROUP BY ALL),
-- Landed rows; doc is null where a row is unreadable.
landed AS (
    SELECT *, CASE WHEN json_type(try_cast(fields_json AS JSON)) = 'OBJECT' THEN json_normalize(fields_json) END AS doc
    FROM (
        SELECT 'json' AS landed_as, line_id, run_no, table_id, record_id, fields_json FROM json_records
        UNION ALL SELECT 'string', line_id, run_no, table_id, record_id, fields_json FROM text_records
    )
),
readable AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY run_no, table_id, record_id) AS is_first
    FROM landed WHERE doc IS NOT NULL
),
-- The members of readable rows, null ones included. fits tells whether one has its declared shape.
members AS (
    SELECT r.landed_as, r.line_id, r.run_no, r.table_id, r.record_id, r.is_first, m.key AS field_name,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN m.type = 'VARCHAR' THEN 'string'
            ELSE lower(nullif(m.type, 'NULL')) END AS kind,
        if(kind = 'number', regexp_replace(m.value ->> '$', '\.0$', ''), m.value ->> '$') AS cell_text,
        if(kind = 'string', m.value::VARCHAR, cell_text) AS cell_json,
        f.field_id, f.field_position, f.field_type, f.number_precision, f.header,
        coalesce(CASE
            WHEN f.field_type = 'autoNumber' OR f.number_precision = 0 THEN kind = 'number' AND cell_text NOT LIKE '%.%'
            WHEN f.field_type IN ('number', 'currency', 'percent') THEN kind = 'number'
            WHEN f.field_type = 'checkbox' THEN kind = 'boolean'
            WHEN f.field_type = 'date' THEN try_cast(cell_text AS DATE)::VARCHAR = cell_text
            WHEN f.field_type = 'dateTime' THEN try_cast(cell_text AS TIMESTAMP) IS NOT NULL
                AND regexp_full_match(cell_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
            WHEN f.field_type IN ('multipleCollaborators', 'multipleAttachments')
                THEN kind = 'array' AND list_has_all(['OBJECT'], json_type(m.value, '$[*]'))
            WHEN f.is_list THEN kind = 'array' AND list_has_all(['VARCHAR'], json_type(m.value, '$[*]'))
            WHEN f.field_type IS NOT NULL THEN kind = 'string'
        END, false) AS fits
    FROM readable r JOIN LATERAL json_each(r.doc) m ON true
    LEFT JOIN fields f ON (f.run_no, f.table_id, f.field_name) = (r.run_no, r.table_id, m.key)
),
cells AS (SELECT * FROM members WHERE kind IS NOT NULL),
-- Readable rows with maps by field name: texts of all cells, typed of the well-typed ones, lists of their elements.
records AS (
    SELECT r.*, table_name, coalesce(c.cells_json, '{}') AS cells_json, c.texts, c.jsons, c.typed, c.lists
    FROM readable r LEFT JOIN table_names USING (table_id) LEFT JOIN (
        SELECT landed_as, line_id,
            '{' || string_agg(to_json(field_name) || ':' || cell_json, ',' ORDER BY field_name) || '}' AS cells_json,
            map_from_entries(list((field_name, cell_text))) AS texts,
            map_from_entries(list((field_name, cell_json))) AS jsons,
            map_from_entries(list((field_name, cell_text)) FILTER (fits)) AS typed,
            map_from_entries(list((field_name, cell_json ->> '$[*]')) FILTER (fits AND kind = 'array')) AS lists
        FROM cells GROUP BY ALL
    ) c USING (landed_as, line_id)
),
snapshots AS (
    SELECT r.*, texts[primary_field] AS name, jsons[primary_field] AS name_json
    FROM records r LEFT JOIN declared USING (run_no, table_id) WHERE is_first
),
newest AS (SELECT * FROM snapshots JOIN last_run USING (run_no) WHERE landed_as = 'json'),
-- Every element of every link cell in the JSON snapshots.
edges AS (
    SELECT e.*, t.record_id IS NOT NULL AS target_found, t.name AS target_name, t.name_json AS target_json
    FROM (
        SELECT run_no, table_id, record_id, field_name, linked_table_id, unnest(lists[field_name]) AS target_id,
            (generate_subscripts(lists[field_name], 1) - 1)::INT AS link_position
        FROM snapshots JOIN fields USING (run_no, table_id) WHERE is_link AND landed_as = 'json'
    ) e LEFT JOIN snapshots t ON (t.run_no, t.table_id, t.record_id) = (e.run_no, e.linked_table_id, e.target_id)
),
-- The declared cells of the JSON snapshots as text, with every link as the list of its targets' names.
resolved AS (
    SELECT run_no, table_id, f.table_name, record_id, field_name, header, is_list,
        if(is_link, '[' || coalesce(names, '') || ']', texts[field_name]) AS cell_text
    FROM snapshots JOIN fields f USING (run_no, table_id) LEFT JOIN (
        SELECT run_no, table_id, record_id, field_name,
            string_agg(coalesce(target_json, 'null'), ',' ORDER BY link_position) AS names
        FROM edges GROUP BY ALL
    ) USING (run_no, table_id, record_id, field_name)
    WHERE landed_as = 'json'
),
-- The cells of the sound lines and rows of the earlier exports; a blank one has no text.
earlier_cells AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_path, record_id) AS is_first
    FROM (
        SELECT file_path, line_id, row_cells[list_position(headers, 'record_id')] AS record_id,
            unnest(headers) AS column_name, 'string' AS kind, nullif(unnest(row_cells), '') AS cell_text
        FROM export_files JOIN (
            SELECT file_path, row_id AS line_id, sheet_rows.cells AS row_cells FROM sheet_rows
            UNION ALL
            SELECT file_path, line_id, [
                if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece)
                FOR piece IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^",])*)', 1)
            ] FROM csv_lines WHERE len(string_split(line_text, '"')) & 1 = 1
        ) USING (file_path) WHERE len(row_cells) = len(headers)
        UNION ALL
        SELECT file_path, line_id, doc ->> 'record_id', m.key,
            CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN m.type = 'VARCHAR' THEN 'string'
                ELSE lower(nullif(m.type, 'NULL')) END AS kind,
            if(kind = 'number', regexp_replace(m.value ->> '$', '\.0$', ''), m.value ->> '$')
        FROM (SELECT *, json_normalize(try_cast(line_text AS JSON)) AS doc FROM archive_lines), json_each(doc) m
        WHERE json_type(doc, 'record_id') = 'VARCHAR'
    ) JOIN export_files USING (file_path) WHERE record_id <> ''
),
earlier AS (
    SELECT file_path, file_kind, table_id, line_id, record_id, is_first,
        map_from_entries(list((column_name, cell_text))) AS texts,
        map_from_entries(list((column_name || ':' || coalesce(kind, ''), cell_text))) AS by_kind
    FROM earlier_cells GROUP BY ALL
),
-- The two sides of the merges of typed movies.
old_movies AS (
    SELECT record_id, title, status, budget, approved, to_json(genres)::VARCHAR AS genres, shelf
    FROM warehouse_movies QUALIFY row_id = min(row_id) OVER (PARTITION BY record_id)
),
new_movies AS (
    SELECT record_id, typed['Title'] AS title, typed['Status'] AS status, typed['Budget']::DOUBLE AS budget,
        typed['Approved']::BOOLEAN AS approved, typed['Genres'] AS genres, typed['Box Office']::DOUBLE AS box_office
    FROM newest WHERE table_name = 'Movies'
),
-- Edits, each once, and the newest non-null value that they give each cell.
changes AS (
    SELECT *, CASE WHEN json_type(try_cast(fields_json AS JSON)) = 'OBJECT' THEN json_normalize(fields_json) END AS doc
    FROM (SELECT DISTINCT * FROM record_changes)
),
edited_cells AS (
    SELECT table_id, record_id, m.key AS field_name, changed_at,
        if(m.type = 'DOUBLE', regexp_replace(m.value, '\.0$', ''), m.value::VARCHAR) AS cell_json
    FROM changes, json_each(doc) m WHERE m.type <> 'NULL'
    QUALIFY row_number() OVER (PARTITION BY table_id, record_id, m.key ORDER BY changed_at DESC, change_id DESC) = 1
),
current_records AS (
    SELECT t.table_name, record_id, map_concat(coalesce(n.jsons, MAP {}), coalesce(e.jsons, MAP {})) AS jsons
    FROM (SELECT table_id, record_id FROM newest UNION SELECT table_id, record_id FROM changes WHERE doc IS NOT NULL)
    JOIN table_names t USING (table_id) LEFT JOIN newest n USING (table_id, record_id) LEFT JOIN (
        SELECT table_id, record_id, map_from_entries(list((field_name, cell_json))) AS jsons
        FROM edited_cells GROUP BY ALL
    ) e USING (table_id, record_id)
)
