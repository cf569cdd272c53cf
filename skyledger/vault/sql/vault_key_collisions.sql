SELECT source_table, hash_key, load_date, count(*) AS change_count,
       count(DISTINCT message) AS distinct_messages,
       last(seq ORDER BY ts_ms, seq, topic) AS winning_seq,
       last(operation ORDER BY ts_ms, seq, topic) AS winning_operation
FROM changes
GROUP BY ALL
HAVING count(*) > 1
