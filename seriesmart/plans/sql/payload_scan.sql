SELECT
    fetch_id,
    code,
    series,
    CASE
        WHEN failed THEN 'failed'
        WHEN malformed THEN 'malformed'
        WHEN len(entries) > 0 THEN 'ok'
        ELSE 'empty'
    END AS status,
    coalesce(len(entries), 0) AS month_count
FROM $fetch_documents
LEFT JOIN series_catalogue USING (code)
