SELECT
    series_id,
    series_label,
    date_id,
    value,
    change_pct,
    deviation_pct,
    (max(t) OVER () - t)::INTEGER AS months_behind
FROM $signals
QUALIFY t = max(t) OVER (PARTITION BY series_id)
