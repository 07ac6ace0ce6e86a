SELECT record_id, texts['title'] AS title, texts['status'] AS status, texts['reel_code'] AS reel_code,
    texts['tagline'] AS tagline, texts['slogan'] AS slogan, texts['studio'] AS studio, texts['actors'] AS actors
FROM (
    SELECT record_id, map_from_entries(list((header, nullif(newest_text, '')))) AS texts
    FROM (
        SELECT record_id, header, max_by(cell_text, run_no) AS newest_text
        FROM resolved WHERE table_name = 'Movies' AND cell_text IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
