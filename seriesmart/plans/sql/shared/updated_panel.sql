-- The panel of the raw layer and the update feed together.
WITH feeds AS $all_feeds
SELECT * FROM (WITH raw_trade AS (SELECT * FROM feeds) SELECT * FROM $panel)
