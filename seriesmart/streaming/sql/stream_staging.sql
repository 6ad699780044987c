WITH raw_trade AS (SELECT DISTINCT * FROM trade_updates)
SELECT
    update_id,
    period AS trade_date,
    series_id AS series_name,
    value AS value_gbp_m,
    trim(unit, ' ') AS unit,
    trim(source, ' ') AS source,
    ingested_at
FROM $staged
