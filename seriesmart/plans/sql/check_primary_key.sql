SELECT
    series_id,
    period,
    if(series_id IS NULL OR period IS NULL, 'null_key', 'duplicate') AS violation,
    count(*) AS row_count,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values
FROM (SELECT trim(series, ' ') AS series_id, period, value FROM raw_trade)
GROUP BY series_id, period
HAVING violation = 'null_key' OR row_count > 1
