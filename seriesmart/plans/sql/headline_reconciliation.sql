SELECT
    market,
    trade_direction,
    date_id,
    sum(value) FILTER (commodity_category = 'headline') AS headline_value,
    sum(value) FILTER (commodity_category = 'geographic') AS partner_value,
    count(*) FILTER (commodity_category = 'geographic') AS partner_count,
    partner_value / nullif(headline_value, 0) AS coverage,
    abs(partner_value - headline_value) <= 0.01 * abs(headline_value) AS reconciled
FROM $signals
WHERE market IS NOT NULL AND trade_direction IS NOT NULL
GROUP BY market, trade_direction, date_id
HAVING headline_value IS NOT NULL AND partner_count > 0
