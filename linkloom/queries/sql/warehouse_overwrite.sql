SELECT record_id, by_kind['Title:string'] AS title, by_kind['Status:string'] AS status,
    by_kind['Budget:number']::DOUBLE AS budget,
    if(list_has_all(['VARCHAR'], json_type(by_kind['Genres:array'], '$[*]')), texts['Genres'], NULL) AS genres
FROM earlier WHERE file_path = 'JSON/Movies.json'
