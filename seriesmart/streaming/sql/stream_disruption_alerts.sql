WITH history AS $panel,
compared AS (
    SELECT
        update_id,
        series_name AS series_id,
        date_trunc('month', trade_date)::DATE AS month_start,
        value_gbp_m,
        list(value ORDER BY date_id DESC)[:11] AS recent
    FROM $stream_staging
    JOIN history ON history.series_id = series_name AND date_id < date_trunc('month', trade_date)
    GROUP BY ALL
)
SELECT
    update_id,
    series_id,
    month_start AS date_id,
    value_gbp_m AS value,
    list_avg(list_append(recent, value)) AS baseline,
    (value - baseline) / nullif(baseline, 0) * 100 AS deviation_pct
FROM compared
WHERE abs(deviation_pct) > 15
