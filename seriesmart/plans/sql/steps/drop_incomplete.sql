SELECT * EXCLUDE (series_id, date_id) FROM $staged
