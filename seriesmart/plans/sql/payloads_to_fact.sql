WITH raw_trade AS (SELECT *, '' AS ingested_at FROM $ingested_rows)
SELECT * FROM $fact_trade_monthly
