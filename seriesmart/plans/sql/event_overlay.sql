SELECT
    series_id,
    date_id,
    value,
    count(event_id)::INTEGER AS event_count,
    string_agg(event_id, ',' ORDER BY event_id) AS event_ids
FROM $panel
LEFT JOIN $event_spans ON t BETWEEN first_t AND last_t
GROUP BY series_id, date_id, value
