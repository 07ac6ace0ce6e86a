WITH counted AS (
    SELECT file_path, column_name, count(cell_text) AS n_filled, [
        count(*) FILTER (regexp_full_match(cell_text, '-?(0|[1-9]\d{0,17})(\.0)?')),
        count(*) FILTER (regexp_full_match(cell_text, '-?(0|[1-9]\d{0,17})(\.\d+)?')),
        count(*) FILTER (cell_text IN ('True', 'False')),
        count(try_cast(regexp_extract(cell_text, '^\d{4}-\d\d-\d\d$') AS DATE))
    ] AS fitting
    FROM (SELECT file_path, unnest(headers) AS column_name FROM export_files WHERE file_kind = 'csv')
    LEFT JOIN earlier_cells USING (file_path, column_name) GROUP BY ALL
)
SELECT file_path, column_name, n_filled,
    if(2 * most > n_filled, ['bigint', 'double', 'boolean', 'date'][list_position(fitting, most)], 'string')
        AS best_type,
    if(2 * most > n_filled, n_filled - most, 0) AS n_misfits
FROM (SELECT *, list_max(fitting) AS most FROM counted)
