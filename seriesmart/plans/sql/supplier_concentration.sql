WITH partners AS (
    SELECT market, year(date_id)::INTEGER AS year, series_id, sum(value) AS supplied
    FROM $signals
    WHERE trade_direction = 'import' AND commodity_category = 'geographic' AND market IS NOT NULL
    GROUP BY ALL
    HAVING supplied > 0
)
SELECT
    market,
    year,
    count(*) AS partner_count,
    sum(share * share) AS concentration,
    first(series_id ORDER BY share DESC, series_id) AS top_partner,
    max(share) AS top_share
FROM (SELECT *, supplied / sum(supplied) OVER (PARTITION BY market, year) AS share FROM partners)
GROUP BY market, year
