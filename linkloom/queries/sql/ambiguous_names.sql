WITH incoming AS (
    SELECT run_no, linked_table_id AS table_id, target_id AS record_id, count(*) AS n FROM edges GROUP BY 1, 2, 3
)
SELECT run_no, table_id, name AS primary_text, count(*) AS n_records, min(record_id) AS first_record_id,
    coalesce(sum(n), 0)::BIGINT AS n_links
FROM snapshots LEFT JOIN incoming USING (run_no, table_id, record_id)
WHERE landed_as = 'json' AND name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
