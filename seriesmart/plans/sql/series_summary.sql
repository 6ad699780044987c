SELECT
    series,
    count(finite) AS value_count,
    round_even(avg(finite), 0) + 0 AS mean_value,
    round_even(min(finite), 0) + 0 AS min_value,
    round_even(max(finite), 0) + 0 AS max_value
FROM (SELECT series, CASE WHEN isfinite(value) THEN value END AS finite FROM raw_trade)
WHERE series IS NOT NULL
GROUP BY series
