SELECT series_id, commodity_category FROM $dim_series
