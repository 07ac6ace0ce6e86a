SELECT line_id, file_path, record_id, column_name, cell_text
FROM earlier_cells WHERE file_kind = 'csv' AND column_name <> 'record_id'
