SELECT date_id, series_id, value_gbp_m, mom_change_pct FROM $fact_trade_monthly
