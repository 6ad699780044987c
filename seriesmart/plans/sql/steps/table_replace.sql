SELECT series_id, date_id, value, ingested_at FROM $updated_panel
