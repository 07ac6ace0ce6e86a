SELECT record_id, by_kind['Title:string'] AS title,
    if(texts['Release Year'] LIKE '%.%', NULL, by_kind['Release Year:number'])::BIGINT AS release_year,
    by_kind['Budget:number']::DOUBLE AS budget,
    try_cast(regexp_extract(texts['Release Date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
    try_cast(regexp_extract(texts['Last Review'], '^[\d-]{10}T[\d:]{8}(\.\d+)?Z$') AS TIMESTAMP) AS last_review,
    by_kind['Approved:boolean']::BOOLEAN AS approved,
    if(list_has_all(['VARCHAR'], json_type(by_kind['Actors:array'], '$[*]')), texts['Actors'], NULL) AS actors,
    if(list_has_all(['OBJECT'], json_type(by_kind['Owners:array'], '$[*]')), texts['Owners'], NULL) AS owners
FROM earlier WHERE file_path = 'JSON/Movies.json'
