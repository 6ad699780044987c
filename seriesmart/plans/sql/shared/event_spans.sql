-- The first and last month step of the events that cover any month.
SELECT
    event_id,
    date_diff('month', DATE '2019-01-01', starts) AS first_t,
    date_diff('month', DATE '2019-01-01', ends) AS last_t
FROM $typed_events
WHERE starts <= ends
