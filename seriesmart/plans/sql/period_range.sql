SELECT min(period) AS first_period, max(period) AS last_period FROM raw_trade
