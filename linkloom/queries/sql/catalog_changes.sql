WITH steps AS (
    SELECT n.base_id, n.run_no, n.table_id, previous_run
    FROM declared n JOIN runs USING (run_no) JOIN declared o ON (o.run_no, o.table_id) = (previous_run, n.table_id)
), olds AS (
    SELECT s.*, field_id, field_name AS old_name, field_type AS old_type
    FROM steps s JOIN fields f ON (f.run_no, f.table_id) = (previous_run, s.table_id)
), news AS (
    SELECT s.*, field_id, field_name AS new_name, field_type AS new_type
    FROM steps s JOIN fields USING (run_no, table_id)
), found AS (
    SELECT *, unnest([if(old_name IS NULL, 'added', NULL), if(new_name IS NULL, 'dropped', NULL),
        if(old_name <> new_name, 'renamed', NULL), if(old_type <> new_type, 'retyped', NULL)]) AS change_kind
    FROM olds NATURAL FULL JOIN news
)
SELECT base_id, run_no, table_id, field_id, change_kind, old_name, new_name, old_type, new_type,
    change_kind IN ('renamed', 'retyped') AS is_breaking,
    (SELECT count(DISTINCT record_id) FROM cells c
        WHERE c.run_no = previous_run AND c.table_id = found.table_id AND c.field_name = old_name) AS n_cells
FROM found WHERE change_kind IS NOT NULL
