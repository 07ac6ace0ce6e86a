SELECT record_id, count(*) AS n_rows, to_json(list(texts['Actors'] ORDER BY line_id))::VARCHAR AS actors,
    to_json(list(texts['Genres'] ORDER BY line_id))::VARCHAR AS genres
FROM earlier WHERE file_path = 'Workbook/Movies JOIN' GROUP BY record_id
