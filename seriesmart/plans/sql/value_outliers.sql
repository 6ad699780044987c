WITH centred AS (
    SELECT series_id, period, value, median(value) OVER (PARTITION BY series_id) AS median_value
    FROM $staged
),
spread AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY series_id) AS mad FROM centred
)
SELECT *, (value - median_value) / mad AS score
FROM spread
WHERE mad > 0 AND abs(value - median_value) > 10 * mad
