WITH known_then AS (SELECT * FROM raw_trade WHERE ingested_at < '2023-01-01')
SELECT
    series_id,
    date_id,
    past.value AS value_then,
    past.deviation_pct AS deviation_then,
    present.value AS value_now,
    present.deviation_pct AS deviation_now
FROM (WITH raw_trade AS (SELECT * FROM known_then) SELECT * FROM $signals) AS past
JOIN $signals AS present USING (series_id, date_id)
