WITH expected AS (
    SELECT record_id, product(greatest(json_array_length(try_cast(cell_text AS JSON)), 1))::BIGINT AS n
    FROM earlier_cells WHERE file_path = 'Workbook/Movies' AND is_first AND column_name NOT IN ('Title', 'record_id')
        AND column_name IN (SELECT unnest(headers) FROM export_files WHERE file_path = 'Workbook/Movies JOIN')
    GROUP BY ALL
), actual AS (
    SELECT record_id, count(*) AS n FROM earlier WHERE file_path = 'Workbook/Movies JOIN' GROUP BY ALL
)
SELECT record_id, coalesce(expected.n, 0) AS expected_rows, coalesce(actual.n, 0) AS actual_rows
FROM expected FULL JOIN actual USING (record_id) WHERE expected_rows <> actual_rows
