WITH spreads AS (
    SELECT
        series_id,
        coalesce(commodity_category, 'unknown') AS commodity_category,
        disruption_risk_weight,
        count(change_pct) AS change_count,
        stddev_samp(change_pct) AS volatility
    FROM $signals
    GROUP BY ALL
    HAVING change_count >= 12
)
SELECT *, rank() OVER (PARTITION BY commodity_category ORDER BY volatility DESC) AS volatility_rank
FROM spreads
