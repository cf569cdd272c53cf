-- The messages without a fault.
SELECT * EXCLUDE (fault), md5(key_text) AS hash_key, to_timestamp(ts_ms // 1000) AS load_date
FROM judged_messages
WHERE fault IS NULL
