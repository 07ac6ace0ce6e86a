SELECT table_id, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_changes,
    count(DISTINCT record_id) AS n_records, count(*) FILTER (landed_at > changed_at + INTERVAL 1 HOUR) AS n_late,
    count(*) - count(doc) AS n_unreadable
FROM changes GROUP BY table_id, hour_start
