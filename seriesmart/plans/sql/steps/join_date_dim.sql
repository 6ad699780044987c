SELECT date_id, series_id, value_gbp_m, period_label FROM $fact_trade_monthly
