WITH panel AS $panel
SELECT
    panel.series_id,
    panel.date_id,
    panel.value,
    earlier.value AS prior_value,
    (panel.value - earlier.value) / nullif(earlier.value, 0) * 100 AS yoy_change_pct,
    panel.value / nullif(base, 0) * 100 AS index_2019
FROM panel
LEFT JOIN (SELECT series_id, avg(value) AS base FROM panel WHERE year(date_id) = 2019 GROUP BY ALL)
    USING (series_id)
LEFT JOIN panel AS earlier ON earlier.series_id = panel.series_id AND earlier.t = panel.t - 12
