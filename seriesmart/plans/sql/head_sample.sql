SELECT
    (row_number() OVER (ORDER BY ingested_at, period, series, value, unit, source))::INTEGER
        AS row_no,
    *
FROM raw_trade
QUALIFY row_no <= 10
