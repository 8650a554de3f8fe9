SELECT DISTINCT * EXCLUDE (payload), try_cast(payload AS json) AS body FROM meta_feeds
