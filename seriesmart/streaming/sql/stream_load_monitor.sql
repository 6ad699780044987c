WITH loads AS (
    SELECT
        period,
        left(ingested_at, 10) AS prefix,
        CASE WHEN try_cast(prefix AS DATE)::VARCHAR = prefix THEN prefix::DATE END AS loaded,
        (period IS NOT NULL AND series IS NOT NULL AND isfinite(value)) IS TRUE AS complete
    FROM raw_trade
)
SELECT
    coalesce(loaded::VARCHAR, 'unknown') AS load_day,
    count(*) AS row_count,
    count(*) FILTER (NOT complete) AS incomplete_count,
    count(*) FILTER (complete AND date_diff('month', period, loaded) > 2) AS late_count,
    min(period) AS first_period,
    max(period) AS last_period
FROM loads
GROUP BY loaded
