"""Declared schemas of the input tables."""

RAW_COLUMNS = ("period", "series", "value", "unit", "source", "ingested_at")

INPUT_SCHEMAS = {
    "raw_trade": (
        "period date, series string, value double, unit string, source string, ingested_at string"
    ),
    "trade_updates": (
        "update_id bigint, period date, value double, series string, unit string, source string, "
        "ingested_at string"
    ),
    "api_payloads": (
        "fetch_id bigint, code string, fetched_at timestamp, http_status int, body string"
    ),
    "csv_files": "file_id bigint, file_name string, csv_text string",
    "series_catalogue": "code string, series string",
    "series_attributes": (
        "series string, series_label string, commodity_category string, "
        "disruption_risk_weight decimal(3,2), market string"
    ),
    "scenario_params": (
        "series string, base double, trend double, seasonal_amp double, noise_scale double"
    ),
    "scenario_shocks": "series string, start_idx int, magnitude double, decay double",
    "disruption_events": (
        "event_id string, event_name string, start_date string, end_date string, description string"
    ),
}
