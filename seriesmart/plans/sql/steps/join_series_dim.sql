SELECT date_id, series_id, value_gbp_m, commodity_category, trade_direction, disruption_risk_weight
FROM $fact_trade_monthly
