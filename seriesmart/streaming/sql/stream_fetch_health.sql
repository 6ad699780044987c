WITH windows AS (
    SELECT
        date_trunc('hour', fetched_at AT TIME ZONE 'UTC') - to_hours(unnest([0, 1, 2]))
            AS window_start,
        http_status
    FROM api_payloads
)
SELECT
    window_start,
    window_start + INTERVAL 3 HOUR AS window_end,
    count(*) AS fetch_count,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_count,
    count(*) FILTER (http_status IS NULL) AS timeout_count,
    failed_count / fetch_count AS failure_rate
FROM windows
GROUP BY window_start
