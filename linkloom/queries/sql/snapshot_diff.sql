WITH present AS (
    SELECT run_no, table_id, record_id, texts FROM snapshots WHERE landed_as = 'json'
), pairs AS (
    SELECT run_no, table_id, record_id, o.texts AS old_texts, n.texts AS new_texts,
        CASE WHEN o.record_id IS NULL THEN 'inserted' WHEN n.record_id IS NULL THEN 'deleted' END AS whole_change
    FROM (SELECT * REPLACE (next_run AS run_no) FROM present JOIN runs USING (run_no) WHERE next_run IS NOT NULL) o
    FULL JOIN (SELECT * FROM present JOIN runs USING (run_no) WHERE previous_run IS NOT NULL) n
    USING (run_no, table_id, record_id)
)
SELECT run_no, table_id, record_id,
    CASE WHEN old_texts[member] IS NULL THEN 'filled' WHEN new_texts[member] IS NULL THEN 'cleared'
        ELSE 'changed' END AS change_kind,
    member AS field_name, old_texts[member] AS old_text, new_texts[member] AS new_text
FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(old_texts), map_keys(new_texts)))) AS member FROM pairs)
WHERE whole_change IS NULL AND old_text IS DISTINCT FROM new_text
UNION ALL SELECT run_no, table_id, record_id, whole_change, NULL, NULL, NULL FROM pairs WHERE whole_change IS NOT NULL
