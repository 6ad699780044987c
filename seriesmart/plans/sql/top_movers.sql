WITH moves AS (
    SELECT
        * REPLACE (coalesce(commodity_category, 'unknown') AS commodity_category),
        if(change > 0, 'rise', 'fall') AS movement
    FROM $signals
    WHERE change <> 0
)
SELECT
    date_id,
    commodity_category,
    movement,
    (row_number() OVER (
        PARTITION BY date_id, commodity_category, movement ORDER BY abs(change) DESC, series_id
    ))::INTEGER AS place,
    series_id,
    value,
    change AS change_gbp_m
FROM moves
QUALIFY place <= 5
