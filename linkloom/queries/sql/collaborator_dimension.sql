SELECT user_id, newest_user ->> 'name' AS user_name, newest_user ->> 'email' AS email, n_names, n_records
FROM (
    SELECT u.value ->> 'id' AS user_id,
        first(u.value ORDER BY run_no DESC, line_id, field_position, u.key::INT) AS newest_user,
        count(DISTINCT u.value ->> 'name') AS n_names,
        count(DISTINCT (table_id, record_id)) FILTER (run_no = (FROM last_run)) AS n_records
    FROM cells, json_each(cell_json) u WHERE field_type = 'multipleCollaborators' AND fits AND is_first GROUP BY 1
) WHERE user_id IS NOT NULL
