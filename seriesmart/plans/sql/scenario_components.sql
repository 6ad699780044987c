WITH parts AS (
    SELECT
        series,
        (DATE '2019-01-01' + to_months(t))::DATE AS period,
        t,
        nullif(base + trend * t, 'NaN') AS trend_level,
        nullif(seasonal_amp * sin(2 * pi() * t / 12 - pi() / 2), 'NaN') AS seasonal,
        (
            SELECT coalesce(sum(magnitude * exp(-decay * (t - start_idx))), 0)
            FROM $usable_shocks AS shock
            WHERE shock.series = spine.series AND start_idx <= t
        ) AS shocks
    FROM (SELECT *, unnest(range(72))::INTEGER AS t FROM scenario_params) AS spine
)
SELECT *, if(trend_level + seasonal + shocks < 0, 0, trend_level + seasonal + shocks) AS value
FROM parts
