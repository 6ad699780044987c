SELECT
    row_number() OVER (ORDER BY series_name, trade_date, value_gbp_m, trade_id) AS record_no,
    trade_id,
    series_name AS series_id,
    trade_date AS date_id,
    value_gbp_m
FROM $stg_trade
