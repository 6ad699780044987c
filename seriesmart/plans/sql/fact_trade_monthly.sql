WITH measures AS (
    SELECT trade_id, trade_date AS date_id, series_name AS series_id, value_gbp_m FROM $stg_trade
)
SELECT metrics.*, period_label, commodity_category, trade_direction, disruption_risk_weight
FROM $window_metrics AS metrics
JOIN $dim_date USING (date_id)
JOIN $dim_series USING (series_id)
