WITH RECURSIVE studios AS (
    SELECT record_id, lists['Parent'][1] AS parent FROM newest WHERE table_name = 'Studios'
), below AS (
    SELECT record_id, record_id AS member FROM studios
    UNION SELECT b.record_id, s.record_id FROM below b JOIN studios s ON s.parent = b.member
)
SELECT b.record_id, count(DISTINCT member) AS n_studios, count(m.record_id) AS n_movies,
    coalesce(sum(typed['Budget']::DECIMAL(38, 2)), 0) AS total_budget
FROM below b LEFT JOIN newest m ON m.table_name = 'Movies' AND m.lists['Studio'][1] = member GROUP BY b.record_id
