SELECT date_id, series_id, value_gbp_m, deviation_from_12m_avg_pct FROM $fact_trade_monthly
