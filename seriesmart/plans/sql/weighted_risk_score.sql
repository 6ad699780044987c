SELECT
    market,
    date_id,
    count(*) AS series_count,
    count(*) FILTER (abs(deviation_pct) > 15) AS flagged_count,
    sum(disruption_risk_weight * abs(deviation_pct)) / sum(disruption_risk_weight) AS risk_score
FROM $signals
WHERE deviation_pct IS NOT NULL AND market IS NOT NULL AND disruption_risk_weight > 0
GROUP BY market, date_id
