WITH entries AS $fetch_entries,
rejects (fetch_id, entry_no, field_name, raw_text) AS (
    SELECT fetch_id, entry_no, 'date', date_text FROM entries WHERE period IS NULL
    UNION ALL
    SELECT fetch_id, entry_no, 'value', value_text FROM entries WHERE value IS NULL
)
SELECT
    fetch_id,
    entry_no,
    field_name,
    if(raw_text IS NULL, 'missing', 'unreadable') AS reason,
    raw_text
FROM rejects
