SELECT period AS date_id, series_id, value AS value_gbp_m
FROM $staged
ORDER BY series_id, period, value
