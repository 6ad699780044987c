SELECT fetch_id, entry_no, series, period, value, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM $fetch_entries
JOIN series_catalogue USING (code)
