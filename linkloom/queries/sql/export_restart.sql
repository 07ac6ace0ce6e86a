SELECT record_id, max_by(typed['Starts'], run_no)::TIMESTAMP AS starts, max_by(typed['Town'], run_no) AS town,
    max_by(typed['Tickets'], run_no)::BIGINT AS tickets, max_by(typed['Sold Out'], run_no)::BOOLEAN AS sold_out
FROM snapshots WHERE table_name = 'Screenings' GROUP BY record_id
