WITH changes AS (SELECT market, series_id, t, change FROM $signals WHERE change IS NOT NULL)
SELECT
    market,
    a.series_id AS series_a,
    b.series_id AS series_b,
    count(*) AS month_count,
    corr(a.change, b.change) AS correlation
FROM changes AS a
JOIN changes AS b USING (market, t)
WHERE a.series_id < b.series_id
GROUP BY ALL
HAVING month_count >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
