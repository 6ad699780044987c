WITH api AS (
    WITH raw_trade AS (SELECT *, '' AS ingested_at FROM $ingested_rows) SELECT * FROM $panel
), csv AS (
    WITH raw_trade AS (
        SELECT * FROM $csv_scan_typed QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_id)
    )
    SELECT * FROM $panel
)
SELECT
    series_id,
    date_id,
    stored.value AS raw_value,
    api.value AS api_value,
    csv.value AS csv_value,
    greatest(raw_value, api_value, csv_value) - least(raw_value, api_value, csv_value) AS spread,
    CASE
        WHEN 100 * spread > greatest(abs(raw_value), abs(api_value), abs(csv_value)) THEN 'conflict'
        WHEN raw_value IS NULL THEN 'missing_in_raw'
        WHEN api_value IS NULL AND csv_value IS NULL THEN 'unconfirmed'
        ELSE 'confirmed'
    END AS status
FROM $panel AS stored
FULL JOIN api USING (series_id, date_id)
FULL JOIN csv USING (series_id, date_id)
