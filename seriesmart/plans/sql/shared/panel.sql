-- The current value of every series and month.
SELECT series_id, date_id, value, ingested_at, date_diff('month', DATE '2019-01-01', date_id) AS t
FROM $staged
QUALIFY row_number() OVER (
    PARTITION BY series_id, date_id ORDER BY ingested_at DESC NULLS LAST, value DESC
) = 1
