WITH feeds AS $all_feeds
SELECT 'first' AS phase, table_name, row_count, value_total FROM $table_sizes
UNION ALL
SELECT 'restarted', table_name, row_count, value_total
FROM (WITH raw_trade AS (SELECT * FROM feeds) SELECT * FROM $table_sizes)
