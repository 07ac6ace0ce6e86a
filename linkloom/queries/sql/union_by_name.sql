SELECT 'old' AS origin, record_id, title, status, budget, shelf FROM warehouse_movies
UNION ALL BY NAME
SELECT 'new' AS origin, record_id, typed['Box Office']::DOUBLE AS box_office, typed['Budget']::DOUBLE AS budget,
    typed['Status'] AS status, typed['Title'] AS title
FROM records WHERE table_name = 'Movies'
