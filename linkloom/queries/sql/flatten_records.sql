SELECT line_id, run_no, record_id, typed['Title'] AS title, typed['Release Year']::BIGINT AS release_year,
    typed['Status'] AS status, typed['Budget']::DOUBLE AS budget, typed['Box Office']::DOUBLE AS box_office,
    typed['Release Date']::DATE AS release_date, typed['Last Review']::TIMESTAMP AS last_review,
    typed['Approved']::BOOLEAN AS approved, typed['Notes'] AS notes, typed['Actors'] AS actors,
    typed['Genres'] AS genres, typed['Posters'] AS posters
FROM records WHERE table_name = 'Movies'
