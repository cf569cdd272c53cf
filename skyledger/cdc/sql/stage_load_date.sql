SELECT topic, seq, ts_ms, load_date
FROM changes
