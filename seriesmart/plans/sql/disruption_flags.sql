SELECT
    series_id,
    date_id,
    value,
    baseline,
    baseline_rows::INTEGER AS baseline_rows,
    deviation_pct,
    if(deviation_pct > 0, 'spike', 'drop') AS kind
FROM $signals
WHERE abs(deviation_pct) > 15
