WITH markets AS (
    SELECT
        market,
        count(DISTINCT series) AS series_count,
        sum(disruption_risk_weight * greatest(greatest(trend_level + seasonal, 0) - value, 0))
            AS weighted_loss
    FROM $scenario_components
    JOIN series_attributes USING (series)
    WHERE isfinite(trend_level + seasonal) AND market IS NOT NULL AND disruption_risk_weight > 0
    GROUP BY market
)
SELECT *, rank() OVER (ORDER BY weighted_loss DESC) AS loss_rank FROM markets
