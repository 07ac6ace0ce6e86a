WITH RECURSIVE parents AS (
    SELECT table_id, field_name, record_id AS reached, target_id
    FROM edges JOIN last_run USING (run_no) WHERE table_id = linked_table_id AND link_position = 0 AND target_found
), walks AS (
    SELECT table_id, field_name, record_id, record_id AS reached, []::VARCHAR[] AS passed
    FROM newest JOIN fields USING (run_no, table_id) WHERE is_link AND table_id = linked_table_id
    UNION ALL
    SELECT table_id, field_name, record_id, target_id, list_append(passed, reached)
    FROM walks JOIN parents USING (table_id, field_name, reached) WHERE NOT list_contains(passed, reached)
)
SELECT table_id, field_name, record_id, if(is_cyclic, NULL, reached) AS root_id,
    if(is_cyclic, NULL, len(passed))::INT AS depth, is_cyclic
FROM (SELECT *, list_contains(passed, reached) AS is_cyclic FROM walks)
QUALIFY row_number() OVER (PARTITION BY table_id, field_name, record_id ORDER BY len(passed) DESC) = 1
