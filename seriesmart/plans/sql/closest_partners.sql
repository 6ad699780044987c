WITH pairs AS (SELECT * FROM $series_correlation), both_ways AS (
    SELECT market, series_a AS series_id, series_b AS partner_id, month_count, correlation FROM pairs
    UNION ALL
    SELECT market, series_b, series_a, month_count, correlation FROM pairs
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY series_id ORDER BY round(correlation, 9) DESC, partner_id
    )::INT AS place
FROM both_ways
QUALIFY place <= 3
