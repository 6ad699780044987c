-- The months of each catalogued code's last fetch as raw rows, without their load time.
SELECT period, value, series, 'GBP_million' AS unit, 'ONS_MRET' AS source
FROM $fetch_entries
JOIN series_catalogue USING (code)
WHERE is_last
