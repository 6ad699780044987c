SELECT series_id, date_id, value, change_pct, deviation_pct FROM $signals
