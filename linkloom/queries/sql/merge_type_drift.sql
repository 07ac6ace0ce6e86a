SELECT record_id, coalesce(n.texts['Reel Code'], o.texts['Reel Code']) AS reel_code,
    coalesce(try_cast(n.jsons['Release Year'] AS DOUBLE), o.by_kind['Release Year:number']::DOUBLE) AS release_year
FROM (SELECT * FROM earlier WHERE file_path = 'JSON/Movies.json' AND is_first) o
FULL JOIN (SELECT * FROM newest WHERE table_name = 'Movies') n USING (record_id)
