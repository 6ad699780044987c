SELECT 'raw_trade' AS feed, NULL::BIGINT AS update_id, * FROM raw_trade
UNION ALL BY NAME
SELECT 'trade_updates' AS feed, * FROM trade_updates
