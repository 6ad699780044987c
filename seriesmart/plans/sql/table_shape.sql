SELECT 'raw_trade' AS table_name, row_count, column_count, column_names FROM $raw_profile
UNION ALL
SELECT
    'trade_updates',
    (SELECT count(*) FROM trade_updates),
    count(*)::INTEGER,
    string_agg(column_name, ',')
FROM (DESCRIBE trade_updates)
