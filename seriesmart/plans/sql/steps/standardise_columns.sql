SELECT
    period AS trade_date,
    trim(series, ' ') AS series_name,
    value AS value_gbp_m,
    trim(unit, ' ') AS unit,
    trim(source, ' ') AS source,
    ingested_at
FROM raw_trade
