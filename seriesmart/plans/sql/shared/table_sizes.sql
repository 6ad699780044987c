-- The extent of the five tables of the star schema.
WITH staged AS $staged
SELECT
    'stg_trade' AS table_name, count(*) AS row_count, 7 AS column_count, sum(value) AS value_total
FROM staged
UNION ALL SELECT 'dim_date', count(DISTINCT period), 7, NULL FROM staged
UNION ALL SELECT 'dim_series', count(DISTINCT series_id), 5, NULL FROM staged
UNION ALL SELECT 'dim_event', count(*), 5, NULL FROM $dim_event
UNION ALL SELECT 'fact_trade_monthly', count(*), 12, sum(value) FROM staged
