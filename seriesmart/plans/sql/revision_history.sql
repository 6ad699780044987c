WITH feeds AS $all_feeds,
loads AS (
    SELECT series_id, date_id, ingested_at, max(value) AS value
    FROM (WITH raw_trade AS (SELECT * FROM feeds) SELECT * FROM $staged)
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM loads
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY series_id, date_id ORDER BY ingested_at
    )
)
SELECT
    series_id,
    date_id,
    row_number() OVER versions AS version_no,
    value,
    ingested_at AS valid_from,
    lead(ingested_at) OVER versions AS valid_to,
    value - lag(value) OVER versions AS revision
FROM changes
WINDOW versions AS (PARTITION BY series_id, date_id ORDER BY ingested_at)
