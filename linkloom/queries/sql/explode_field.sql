SELECT row_id, record_id, (a.number - 1)::INT AS actor_position, a.actor_id
FROM warehouse_movies LEFT JOIN unnest(actors) WITH ORDINALITY a(actor_id, number) ON true
