SELECT date_id, series_id, value_gbp_m, rolling_12m_avg FROM $fact_trade_monthly
