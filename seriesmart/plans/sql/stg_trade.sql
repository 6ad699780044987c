SELECT
    row_number() OVER (
        ORDER BY
            period, series, value, ingested_at NULLS FIRST, unit NULLS FIRST, source NULLS FIRST
    ) AS trade_id,
    period AS trade_date,
    series_id AS series_name,
    value AS value_gbp_m,
    trim(unit, ' ') AS unit,
    trim(source, ' ') AS source,
    ingested_at
FROM $staged
