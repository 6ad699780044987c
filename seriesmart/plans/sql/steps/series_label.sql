SELECT series_id, series_label FROM $dim_series
