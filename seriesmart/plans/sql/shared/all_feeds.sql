-- The raw layer and the update feed as one raw table.
SELECT * FROM raw_trade
UNION ALL BY NAME
SELECT * EXCLUDE (update_id) FROM trade_updates
