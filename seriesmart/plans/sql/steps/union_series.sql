SELECT * FROM $all_feeds
