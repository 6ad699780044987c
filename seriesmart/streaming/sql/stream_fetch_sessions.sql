WITH marked AS (
    SELECT
        code,
        fetch_id,
        fetched_at AT TIME ZONE 'UTC' AS moment,
        coalesce(http_status >= 400, true) AS failed,
        coalesce(moment - lag(moment) OVER timeline > INTERVAL 30 MINUTE, true) AS opens
    FROM api_payloads
    WHERE code IS NOT NULL
    WINDOW timeline AS (PARTITION BY code ORDER BY fetched_at, fetch_id)
)
SELECT
    code,
    min(moment) AS first_at,
    max(moment) AS last_at,
    count(*) AS attempt_count,
    count(*) FILTER (failed) AS failed_count,
    last(failed ORDER BY moment, fetch_id) AS ended_failed
FROM (
    SELECT *, count_if(opens) OVER (PARTITION BY code ORDER BY moment, fetch_id) AS burst
    FROM marked
)
GROUP BY code, burst
