SELECT run_no, record_id, texts['Title'] AS title, texts['Studio'] AS studio, texts['Actors'] AS actors,
    texts['Director(s)'] AS directors, texts['Sequel Of'] AS sequel_of, texts['Premiere'] AS premiere
FROM (
    SELECT run_no, record_id, map_from_entries(list((field_name, cell_text))) AS texts
    FROM resolved WHERE table_name = 'Movies' GROUP BY ALL
)
