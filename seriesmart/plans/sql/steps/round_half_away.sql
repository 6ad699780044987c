SELECT period AS date_id, series_id, value AS value_gbp_m, round(value, 2) + 0 AS rounded
FROM $staged
