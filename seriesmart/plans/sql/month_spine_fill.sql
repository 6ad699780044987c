WITH panel AS $panel,
spine AS (SELECT series_id, unnest(range(72)) AS t FROM (SELECT DISTINCT series_id FROM panel))
SELECT
    spine.series_id,
    (DATE '2019-01-01' + to_months(spine.t::INTEGER))::DATE AS date_id,
    spine.t::INTEGER AS t,
    CASE WHEN panel.t = spine.t THEN panel.value END AS value,
    panel.value AS filled_value,
    (spine.t - panel.t)::INTEGER AS months_since_observed
FROM spine
ASOF LEFT JOIN panel ON spine.series_id = panel.series_id AND spine.t >= panel.t
