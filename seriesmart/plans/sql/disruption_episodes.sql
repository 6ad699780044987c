WITH marked AS (
    SELECT
        *,
        (lag(kind) OVER timeline = kind AND lag(date_id) OVER timeline = date_id - INTERVAL 1 MONTH)
            IS NOT TRUE AS opens
    FROM $disruption_flags
    WINDOW timeline AS (PARTITION BY series_id ORDER BY date_id)
)
SELECT
    series_id,
    min(date_id) AS start_month,
    max(date_id) AS end_month,
    kind,
    count(*)::INTEGER AS month_count,
    if(kind = 'spike', max(deviation_pct), min(deviation_pct)) AS peak_deviation_pct
FROM (
    SELECT *, count_if(opens) OVER (PARTITION BY series_id ORDER BY date_id) AS episode FROM marked
)
GROUP BY series_id, kind, episode
