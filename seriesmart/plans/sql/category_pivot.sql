SELECT
    market,
    date_id,
    sum(value) FILTER (commodity_category = 'energy') AS energy,
    sum(value) FILTER (commodity_category = 'food') AS food,
    sum(value) FILTER (commodity_category = 'materials') AS materials,
    sum(value) FILTER (commodity_category = 'manufactured') AS manufactured,
    sum(value) AS total_value
FROM $signals
WHERE trade_direction = 'import'
    AND market IS NOT NULL
    AND commodity_category IN ('energy', 'food', 'materials', 'manufactured')
GROUP BY market, date_id
