SELECT file_path, member AS field_name, count(*) FILTER (olds[member] = news[member]) AS n_same,
    count(*) FILTER (olds[member] <> news[member]) AS n_changed, count(*) FILTER (olds[member] IS NULL) AS n_filled,
    count(*) FILTER (news[member] IS NULL) AS n_cleared
FROM (
    SELECT file_path, o.texts AS olds, n.texts AS news,
        unnest(list_distinct(list_concat(map_keys(o.texts), map_keys(n.texts)))) AS member
    FROM earlier o JOIN newest n USING (table_id, record_id) WHERE file_kind = 'ndjson' AND o.is_first
)
WHERE member <> 'record_id' AND coalesce(olds[member], news[member]) IS NOT NULL GROUP BY file_path, member
