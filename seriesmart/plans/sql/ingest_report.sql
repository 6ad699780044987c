SELECT
    code,
    series,
    fetch_id,
    coalesce(len(entries), 0) AS record_count,
    if(record_count > 0, 'ok', 'no_data') AS status,
    (sum(record_count) OVER ())::BIGINT AS total_records
FROM series_catalogue
LEFT JOIN (SELECT * FROM $fetch_documents WHERE is_last) USING (code)
