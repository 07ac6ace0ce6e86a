SELECT line_id, record_id, if(jsons['Actors'] LIKE '[%', jsons['Actors'], '[]') AS actors,
    if(jsons['Genres'] LIKE '[%', jsons['Genres'], '[]') AS genres,
    if(jsons['Owners'] LIKE '[%', jsons['Owners'], '[]') AS owners
FROM records WHERE table_name = 'Movies'
