WITH spans AS $event_spans
SELECT
    series_id,
    date_id,
    deviation_pct,
    first(event_id ORDER BY last_t DESC, event_id) AS last_event_id,
    min(t - last_t)::INTEGER AS months_since_event
FROM $signals
LEFT JOIN spans AS ended ON last_t < t
WHERE abs(deviation_pct) > 15
    AND NOT EXISTS (SELECT 1 FROM spans WHERE t BETWEEN spans.first_t AND spans.last_t)
GROUP BY series_id, date_id, deviation_pct
