SELECT run_no, record_id, texts['Title'] AS title, texts['Studio'] AS studio, texts['Actors'] AS actors,
    texts['Director(s)'] AS directors, texts['Sequel Of'] AS sequel_of, texts['Premiere'] AS premiere,
    texts['Genres'] AS genres, texts['Owners'] AS owners, texts['Posters'] AS posters,
    texts['Studio Country'] AS studio_country
FROM snapshots WHERE table_name = 'Movies'
