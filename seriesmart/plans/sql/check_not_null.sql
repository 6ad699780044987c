SELECT
    'no_null_values' AS check_name,
    count(*) FILTER (value IS NULL OR isnan(value)) AS observed,
    0::BIGINT AS expected,
    observed = expected AS passed
FROM raw_trade
