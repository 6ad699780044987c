WITH files AS (
    SELECT
        file_id,
        max(record_no) AS last_record,
        file_id IN (SELECT file_id FROM $csv_texts) AS header_ok,
        count(*) FILTER (is_bad) AS bad_records,
        min(record_no) FILTER (is_bad) AS first_bad_record
    FROM csv_files
    LEFT JOIN $csv_lines USING (file_id)
    LEFT JOIN $csv_scan_typed USING (file_id, record_no)
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN last_record IS NULL THEN 'no_header'
        WHEN NOT header_ok THEN 'bad_header'
        WHEN bad_records > 0 THEN 'bad_records'
        WHEN last_record = 0 THEN 'no_records'
        ELSE 'ok'
    END AS status,
    coalesce(last_record, 0) AS record_count,
    CASE WHEN header_ok THEN bad_records END AS bad_count,
    first_bad_record
FROM files
