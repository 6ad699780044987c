-- The events with their readable dates.
SELECT
    *,
    if(try_cast(start_date AS DATE)::VARCHAR = start_date, start_date::DATE, NULL) AS starts,
    if(try_cast(end_date AS DATE)::VARCHAR = end_date, end_date::DATE, NULL) AS ends
FROM disruption_events
