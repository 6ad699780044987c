-- The noise-free scenario as raw rows, without their load time.
SELECT
    period,
    series,
    round_even(value * 100, 0) / 100 AS value,
    'GBP_million' AS unit,
    'ONS_MRET_calibrated' AS source
FROM $scenario_components
