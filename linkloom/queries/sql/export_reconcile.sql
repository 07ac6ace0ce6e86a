SELECT record_id, bool_or(place = 'source') AS in_source, bool_or(place = 'csv') AS in_csv,
    bool_or(place = 'sheet') AS in_sheet, bool_or(place = 'ndjson') AS in_archive,
    bool_or(place = 'warehouse') AS in_warehouse, count(DISTINCT nullif(title, ''))::INT AS n_titles
FROM (
    SELECT 'source' AS place, record_id, texts['Title'] AS title FROM newest WHERE table_name = 'Movies'
    UNION ALL SELECT 'warehouse', record_id, title FROM old_movies
    UNION ALL
    SELECT file_kind, record_id, coalesce(texts['Title'], texts['title']) FROM earlier
    WHERE is_first AND file_path IN ('Tables/Movies/' || table_id || '.csv', 'Workbook/Movies', 'JSON/Movies.json')
)
GROUP BY record_id HAVING count(*) < 5 OR n_titles > 1
