SELECT line_id, run_no, table_id, record_id, primary_field, texts[primary_field] AS primary_text
FROM records JOIN declared USING (run_no, table_id) WHERE landed_as = 'json'
