WITH offered AS (
    SELECT run_no, record_id, row_number() OVER w = 1 AS is_unseen,
        texts[field] IS NOT NULL AND texts[field] IS DISTINCT FROM lag(texts[field] IGNORE NULLS) OVER w AS differs
    FROM snapshots, unnest(['Name', 'Born', 'Country', 'Email']) f(field) WHERE table_name = 'People'
    WINDOW w AS (PARTITION BY record_id, field ORDER BY run_no)
), syncs AS (
    SELECT run_no, if(row_number() OVER (ORDER BY run_no) = 1, 'created', 'merged') AS sync_action,
        count(DISTINCT record_id) AS rows_in, count(DISTINCT record_id) FILTER (is_unseen) AS rows_inserted,
        count(DISTINCT record_id) FILTER (differs AND NOT is_unseen) AS rows_updated,
        (sum(rows_inserted) OVER (ORDER BY run_no))::BIGINT AS rows_total
    FROM offered GROUP BY run_no
)
SELECT 'upsert' AS merge_mode, * FROM syncs
UNION ALL SELECT 'insert_only', * REPLACE (0 AS rows_updated) FROM syncs
