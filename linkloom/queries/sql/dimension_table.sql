SELECT run_no, record_id, typed['Name'] AS person_name, typed['Born']::DATE AS born, typed['Country'] AS country,
    typed['Email'] AS email
FROM snapshots WHERE table_name = 'People'
