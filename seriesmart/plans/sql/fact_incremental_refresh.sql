WITH measures AS (
    SELECT 0 AS trade_id, series_id, date_id, value AS value_gbp_m FROM $updated_panel
)
SELECT * EXCLUDE (trade_id) FROM $window_metrics
