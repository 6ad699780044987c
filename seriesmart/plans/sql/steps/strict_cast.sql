SELECT file_id, record_no, period, value
FROM $csv_scan_typed
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_id)
