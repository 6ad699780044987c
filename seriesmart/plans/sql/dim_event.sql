WITH typed AS $typed_events
SELECT event_id, event_name, starts AS start_date, ends AS end_date, description
FROM typed
WHERE (
    SELECT count(DISTINCT event_id) = count(*)
        AND count(starts) = count(start_date)
        AND count(ends) = count(end_date)
    FROM typed
)
