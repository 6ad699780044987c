WITH partners AS (
    SELECT
        series_id,
        market,
        sum(if(year(date_id) < 2021, value, 0)) AS earlier,
        sum(if(year(date_id) < 2021, 0, value)) AS later
    FROM $signals
    WHERE trade_direction = 'import' AND commodity_category = 'geographic' AND market IS NOT NULL
    GROUP BY series_id, market
)
SELECT
    series_id,
    market,
    earlier / nullif(sum(earlier) OVER (PARTITION BY market), 0) AS share_before,
    later / nullif(sum(later) OVER (PARTITION BY market), 0) AS share_after,
    (share_after - share_before) * 100 AS shift_points
FROM partners
