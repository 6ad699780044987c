SELECT row_number() OVER (ORDER BY period, series, value) AS trade_id, period, series, value
FROM $staged
