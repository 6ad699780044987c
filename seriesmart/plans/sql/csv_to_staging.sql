WITH raw_trade AS (
    SELECT * FROM $csv_scan_typed QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_id)
)
SELECT * FROM $stg_trade
