SELECT
    count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE raw_trade))::INTEGER AS column_count,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE raw_trade)) AS column_names,
    count(*) - count(period) AS missing_period,
    count(*) - count(series) AS missing_series,
    count(*) FILTER (value IS NULL OR isnan(value)) AS missing_value,
    count(*) - count(unit) AS missing_unit,
    count(*) - count(source) AS missing_source,
    count(*) - count(ingested_at) AS missing_ingested_at,
    min(period) AS first_period,
    max(period) AS last_period,
    count(DISTINCT series) AS series_count
FROM raw_trade
