SELECT
    period,
    nullif(series, '') AS series,
    CASE WHEN NOT isnan(value) THEN value END AS value,
    nullif(unit, '') AS unit,
    nullif(source, '') AS source,
    nullif(ingested_at, '') AS ingested_at
FROM raw_trade
