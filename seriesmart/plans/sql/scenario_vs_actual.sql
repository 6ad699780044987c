SELECT
    series_id,
    count(*) AS month_count,
    avg(actual.value - planned.value) AS bias,
    avg(abs(actual.value - planned.value)) AS mae,
    sqrt(avg((actual.value - planned.value) ** 2)) AS rmse
FROM $panel AS actual
JOIN $scenario_components AS planned ON series = series_id AND period = date_id
JOIN scenario_params USING (series)
WHERE isfinite(base) AND isfinite(trend) AND isfinite(seasonal_amp)
GROUP BY series_id
