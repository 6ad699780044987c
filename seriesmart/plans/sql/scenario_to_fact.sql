WITH raw_trade AS (SELECT *, '' AS ingested_at FROM $projected_rows)
SELECT * FROM $fact_trade_monthly
