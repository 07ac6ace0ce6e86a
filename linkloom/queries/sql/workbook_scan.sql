SELECT line_id AS row_id, record_id, texts['Title'] AS title, texts['Release Year'] AS release_year,
    texts['Status'] AS status, texts['Budget'] AS budget, texts['Notes'] AS notes, texts['Actors'] AS actors,
    texts['Genres'] AS genres
FROM earlier WHERE file_path = 'Workbook/Movies'
