-- The complete raw rows, with their trimmed series and their month.
SELECT *, trim(series, ' ') AS series_id, date_trunc('month', period)::DATE AS date_id
FROM raw_trade
WHERE period IS NOT NULL AND series IS NOT NULL AND isfinite(value)
