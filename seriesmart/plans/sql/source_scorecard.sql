WITH raw_trade AS (SELECT * FROM $all_feeds), loads AS (
    SELECT
        series_id, date_id, value, ingested_at,
        coalesce(nullif(trim(source, ' '), ''), 'unknown') AS label,
        try_cast(left(ingested_at, 10) AS DATE) - date_id AS lag_days
    FROM $staged
    WHERE regexp_matches(ingested_at, '^\d{4}-\d\d-\d\d') AND lag_days IS NOT NULL
), figures AS (
    SELECT
        *,
        first(value) OVER (PARTITION BY series_id, date_id ORDER BY ingested_at DESC, value DESC) AS final
    FROM loads
    QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY ingested_at, value DESC, label) = 1
)
SELECT
    label AS source,
    year(date_id)::INT AS year,
    count(*) AS figure_count,
    median(lag_days)::DOUBLE AS median_lag_days,
    count(*) FILTER (final <> value) AS revised_count,
    100 * sum(abs(final - value)) / nullif(sum(abs(final)), 0) AS revision_pct
FROM figures
GROUP BY ALL
