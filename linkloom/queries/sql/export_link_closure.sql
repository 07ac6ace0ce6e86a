WITH RECURSIVE links AS MATERIALIZED (
    SELECT table_id, record_id, linked_table_id, target_id FROM edges JOIN last_run USING (run_no) WHERE target_found
), reached(table_id, record_id, hops) USING KEY (table_id, record_id) AS (
    SELECT table_id, record_id, 0 FROM newest WHERE table_name = 'Movies' AND texts['Status'] = 'Filming'
    UNION ALL
    SELECT DISTINCT linked_table_id, target_id, r.hops + 1 FROM reached r JOIN links USING (table_id, record_id)
    ANTI JOIN recurring.reached known ON (known.table_id, known.record_id) = (linked_table_id, target_id)
)
SELECT * FROM reached
