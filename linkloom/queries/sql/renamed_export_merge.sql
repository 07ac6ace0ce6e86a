SELECT table_id, record_id, column_name, cell_text, file_path AS source_path
FROM earlier_cells WHERE file_kind = 'csv' AND is_first AND cell_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_id, record_id, column_name ORDER BY written_at DESC, file_path DESC) = 1
