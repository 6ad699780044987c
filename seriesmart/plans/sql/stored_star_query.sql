SELECT
    event_id,
    year(date_id) AS year,
    coalesce(commodity_category, 'unknown') AS commodity_category,
    coalesce(trade_direction, 'unknown') AS trade_direction,
    count(*) AS row_count,
    count(DISTINCT series_id) AS series_count,
    count(DISTINCT source) AS source_count,
    sum(fact.value_gbp_m) AS total_value,
    count(*) FILTER (abs(deviation_from_12m_avg_pct) > 15) AS disrupted_count
FROM $fact_trade_monthly AS fact
JOIN $stg_trade USING (trade_id)
JOIN $event_spans ON date_diff('month', DATE '2019-01-01', date_id) BETWEEN first_t AND last_t
GROUP BY ALL
