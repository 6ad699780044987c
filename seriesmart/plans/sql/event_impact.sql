SELECT
    event_id,
    series_id,
    (count(*) FILTER (t >= first_t))::INTEGER AS months_during,
    avg(value) FILTER (t >= first_t) AS mean_during,
    (count(*) FILTER (t < first_t))::INTEGER AS months_before,
    avg(value) FILTER (t < first_t) AS mean_before,
    (mean_during - mean_before) / nullif(mean_before, 0) * 100 AS impact_pct
FROM $panel
JOIN $event_spans ON t BETWEEN first_t - 12 AND last_t
GROUP BY event_id, series_id
HAVING months_during > 0
