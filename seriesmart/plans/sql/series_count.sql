SELECT count(DISTINCT series) AS series_count FROM raw_trade
