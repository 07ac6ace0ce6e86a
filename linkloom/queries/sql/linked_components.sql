WITH RECURSIVE links AS MATERIALIZED (
    SELECT table_id || '/' || record_id AS a, linked_table_id || '/' || target_id AS b
    FROM edges JOIN last_run USING (run_no) WHERE target_found
), smallest(node, component_id) USING KEY (node) AS (
    SELECT table_id || '/' || record_id, table_id || '/' || record_id FROM newest
    UNION ALL
    SELECT b, min(s.component_id)
    FROM smallest s JOIN (SELECT a, b FROM links UNION ALL SELECT b, a FROM links) ON s.node = a
    JOIN recurring.smallest known ON known.node = b WHERE s.component_id < known.component_id GROUP BY b
)
SELECT table_id, record_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM newest JOIN declared USING (run_no, table_id) JOIN smallest ON node = table_id || '/' || record_id
