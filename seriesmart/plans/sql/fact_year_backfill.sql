SELECT series_id, date_id, year(date_id)::INTEGER AS year, value_gbp_m, rolling_12m_avg
FROM (
    SELECT * FROM $stream_fact_metrics WHERE year(date_id) <> 2024
    UNION ALL
    SELECT * FROM $fact_incremental_refresh WHERE year(date_id) = 2024
)
