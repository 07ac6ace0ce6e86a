SELECT table_id, field_name,
    CASE WHEN count(DISTINCT kind) <> 1 THEN 'string'
        WHEN min(kind) = 'number' THEN if(bool_or(cell_text LIKE '%.%'), 'double', 'bigint')
        ELSE replace(min(kind), 'object', 'struct') END AS inferred_type,
    n_rows, count(kind) AS n_filled
FROM members JOIN (SELECT table_id, count(*) AS n_rows FROM readable GROUP BY ALL) USING (table_id)
WHERE landed_as = 'json' GROUP BY table_id, field_name, n_rows
