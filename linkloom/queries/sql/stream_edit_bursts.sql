WITH marked AS (
    SELECT table_id, record_id, changed_at, (changed_at > lag(changed_at) OVER w + INTERVAL 10 MINUTE) IS TRUE AS starts
    FROM changes WINDOW w AS (PARTITION BY table_id, record_id ORDER BY changed_at)
)
SELECT table_id, record_id, min(changed_at) AS first_change, max(changed_at) AS last_change, count(*) AS n_changes
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY table_id, record_id ORDER BY changed_at) AS burst FROM marked)
GROUP BY table_id, record_id, burst
