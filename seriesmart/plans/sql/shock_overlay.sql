SELECT
    series_id,
    date_id,
    value,
    coalesce(sum(magnitude * exp(-decay * (t - start_idx))), 0) AS shocks,
    greatest(value + shocks, 0) AS shocked_value
FROM $panel
LEFT JOIN $usable_shocks ON series = series_id AND start_idx <= t
GROUP BY series_id, date_id, value
