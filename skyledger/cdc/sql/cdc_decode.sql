SELECT topic, seq, source_table, operation, key_text, hash_key, ts_ms, load_date
FROM changes
