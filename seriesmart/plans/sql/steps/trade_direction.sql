SELECT series_id, trade_direction FROM $dim_series
