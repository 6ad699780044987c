WITH panel AS $panel,
troughs AS (
    SELECT
        event_id,
        series_id,
        avg(value) FILTER (t < first_t) AS baseline,
        first(date_id ORDER BY value, date_id) FILTER (t >= first_t) AS trough_month,
        min(value) FILTER (t >= first_t) AS trough_value
    FROM panel
    JOIN $event_spans ON t BETWEEN first_t - 12 AND last_t
    GROUP BY event_id, series_id
    HAVING baseline > 0 AND trough_value < 0.85 * baseline
)
SELECT
    troughs.*,
    min(date_id) AS recovery_month,
    min(date_diff('month', trough_month, date_id))::INTEGER AS months_to_recover
FROM troughs
LEFT JOIN panel
    ON panel.series_id = troughs.series_id AND date_id > trough_month AND value >= baseline
GROUP BY ALL
