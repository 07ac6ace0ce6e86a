SELECT run_no, record_id, typed['No.']::BIGINT AS screening_no, typed['Movie'] AS movie,
    typed['Starts']::TIMESTAMP AS starts, typed['Town'] AS town, typed['Tickets']::BIGINT AS tickets,
    typed['Sold Out']::BOOLEAN AS sold_out
FROM records WHERE table_name = 'Screenings'
