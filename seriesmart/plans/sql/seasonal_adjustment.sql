WITH panel AS $panel,
trended AS (
    SELECT
        panel.series_id,
        panel.date_id,
        panel.value,
        CASE WHEN count(*) = 13 THEN sum(near.value / if(abs(near.t - panel.t) = 6, 24, 12)) END
            AS trend
    FROM panel
    JOIN panel AS near ON near.series_id = panel.series_id AND abs(near.t - panel.t) <= 6
    GROUP BY ALL
),
effects AS (
    SELECT series_id, month(date_id) AS month_num, avg(value - trend) AS effect
    FROM trended
    GROUP BY ALL
),
seasons AS (
    SELECT series_id, month_num, effect - avg(effect) OVER (PARTITION BY series_id) AS seasonal
    FROM effects
    QUALIFY count(effect) OVER (PARTITION BY series_id) = 12
)
SELECT trended.*, seasonal, value - seasonal AS adjusted
FROM trended
LEFT JOIN seasons ON seasons.series_id = trended.series_id AND month_num = month(date_id)
