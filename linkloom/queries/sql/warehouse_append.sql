WITH first_seen AS (
    SELECT member, min(run_no) AS run_no
    FROM snapshots, unnest(list_append(map_keys(texts), 'record_id')) m(member)
    WHERE table_name = 'Movies' GROUP BY member
)
SELECT run_no, if(row_number() OVER (ORDER BY run_no) = 1, 'created', 'appended') AS load_action, rows_loaded,
    (sum(rows_loaded) OVER (ORDER BY run_no))::BIGINT AS rows_total,
    (SELECT count(*) FROM first_seen f WHERE f.run_no = loads.run_no)::INT AS columns_added,
    (SELECT count(*) FROM first_seen f WHERE f.run_no <= loads.run_no)::INT AS columns_total
FROM (SELECT run_no, count(*) AS rows_loaded FROM snapshots WHERE table_name = 'Movies' GROUP BY run_no) loads
