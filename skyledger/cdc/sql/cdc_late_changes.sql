SELECT topic, seq, source_table, key_text, received_at,
       max(ts_ms) OVER (PARTITION BY source_table, key_text ORDER BY epoch_us(received_at)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms AS behind_ms
FROM changes
QUALIFY behind_ms > 0
