-- The panel with its trailing baseline, its changes and the attributes of its series.
WITH framed AS (
    SELECT
        *,
        avg(value) OVER recent AS baseline,
        count(*) OVER recent AS baseline_rows,
        lag(value) OVER recent AS previous,
        lag(t) OVER recent AS previous_t
    FROM $panel
    WINDOW recent AS (PARTITION BY series_id ORDER BY t ROWS 11 PRECEDING)
)
SELECT
    framed.*,
    (value - baseline) / nullif(baseline, 0) * 100 AS deviation_pct,
    (value - previous) / nullif(previous, 0) * 100 AS change_pct,
    CASE WHEN previous_t = t - 1 THEN value - previous END AS change,
    described.* EXCLUDE (series_id),
    market
FROM framed
JOIN $dim_series AS described USING (series_id)
LEFT JOIN series_attributes ON series = series_id
