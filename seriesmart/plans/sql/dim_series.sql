SELECT
    series_id,
    series_label,
    CASE
        WHEN contains(series_id, 'imports') THEN 'import'
        WHEN contains(series_id, 'exports') THEN 'export'
    END AS trade_direction,
    commodity_category,
    coalesce(disruption_risk_weight, 0)::DECIMAL(3, 2) AS disruption_risk_weight
FROM (SELECT DISTINCT series_id FROM $staged)
LEFT JOIN series_attributes ON series = series_id
