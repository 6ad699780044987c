WITH flows AS (
    SELECT
        market,
        date_id,
        sum(value) FILTER (trade_direction = 'import') AS imports_value,
        sum(value) FILTER (trade_direction = 'export') AS exports_value,
        exports_value - imports_value AS balance
    FROM $signals
    WHERE commodity_category = 'headline' AND market IS NOT NULL AND trade_direction IS NOT NULL
    GROUP BY market, date_id
)
SELECT *, sum(balance) OVER (PARTITION BY market, year(date_id) ORDER BY date_id) AS ytd_balance
FROM flows
