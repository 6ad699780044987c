SELECT period AS date_id, series_id, value AS value_gbp_m, round_even(value, 0) + 0 AS rounded
FROM $staged
