WITH regimes AS (
    SELECT
        series_id,
        period_label,
        count(*) AS month_count,
        avg(value) AS mean_value,
        stddev_samp(value) AS stddev_value
    FROM $panel
    JOIN (SELECT DISTINCT date_trunc('month', date_id) AS date_id, period_label FROM $dim_date)
        USING (date_id)
    GROUP BY series_id, period_label
)
SELECT regimes.*, (mean_value - base) / nullif(base, 0) * 100 AS change_pct
FROM regimes
LEFT JOIN (SELECT series_id, mean_value AS base FROM regimes WHERE period_label = 'pre_covid')
    USING (series_id)
