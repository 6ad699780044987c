SELECT
    series,
    count(*) AS row_count,
    trim(series, ' ') AS series_id,
    count(*) OVER (PARTITION BY trim(series, ' ')) AS spelling_count
FROM raw_trade
GROUP BY series
