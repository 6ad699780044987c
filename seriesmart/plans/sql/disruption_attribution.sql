WITH measured AS (SELECT * FROM $signals), parts AS (
    SELECT
        whole.series_id AS headline_id,
        date_id,
        part.series_id,
        market,
        if(part.commodity_category = 'geographic', 'partner', 'commodity') AS breakdown,
        whole.deviation_pct,
        (part.value - part.baseline) / whole.baseline * 100 AS contribution_points
    FROM measured AS whole
    JOIN measured AS part USING (market, trade_direction, date_id)
    WHERE whole.commodity_category = 'headline' AND abs(whole.deviation_pct) > 15
        AND part.commodity_category IN ('geographic', 'energy', 'food', 'materials', 'manufactured')
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY headline_id, date_id, breakdown
        ORDER BY round(contribution_points / deviation_pct, 12) DESC, series_id
    )::INT AS place
FROM parts
