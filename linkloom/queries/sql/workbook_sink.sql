SELECT record_id, nullif(texts['Name'], '') AS person_name, nullif(texts['Born'], '') AS born,
    nullif(texts['Country'], '') AS country, nullif(texts['Email'], '') AS email
FROM (
    SELECT NULL AS run_no, record_id, texts FROM earlier WHERE file_path = 'Workbook/People' AND is_first
    UNION ALL SELECT run_no, record_id, texts FROM snapshots WHERE table_name = 'People'
)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY run_no NULLS FIRST) = 1
