-- The four metrics over a table named measures. Frames are summed oldest first, because another
-- order could move a mean across a rounding boundary.
WITH framed AS (
    SELECT
        *,
        lag(value_gbp_m) OVER timeline AS previous,
        list(value_gbp_m) OVER (timeline ROWS 2 PRECEDING) AS last_3,
        list(value_gbp_m) OVER (timeline ROWS 11 PRECEDING) AS last_12
    FROM measures
    WINDOW timeline AS (PARTITION BY series_id ORDER BY date_id, value_gbp_m, trade_id)
),
averaged AS (
    SELECT
        * EXCLUDE (last_3, last_12),
        list_reduce(last_3, lambda total, item: total + item) / len(last_3) AS mean_3,
        list_reduce(last_12, lambda total, item: total + item) / len(last_12) AS mean_12
    FROM framed
)
SELECT
    * EXCLUDE (previous, mean_3, mean_12),
    round((value_gbp_m - previous) / nullif(previous, 0) * 100, 2) + 0 AS mom_change_pct,
    round(mean_3, 2) + 0 AS rolling_3m_avg,
    round(mean_12, 2) + 0 AS rolling_12m_avg,
    round((value_gbp_m - mean_12) / nullif(mean_12, 0) * 100, 2) + 0 AS deviation_from_12m_avg_pct
FROM averaged
