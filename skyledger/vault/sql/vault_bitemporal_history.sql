-- A change is followed by a later one from when both are known until one between them is.
WITH numbered AS (
    SELECT source_table, key_text, load_date, topic, seq, operation, received_at,
           row_number() OVER (PARTITION BY source_table, key_text ORDER BY ts_ms, seq, topic) AS n
    FROM changes
), followers AS (
    SELECT source_table, key_text, n, load_date, received_at FROM numbered
    UNION ALL
    SELECT source_table, key_text, max(n) + 1, NULL, min(received_at)
    FROM numbered GROUP BY source_table, key_text
), successions AS (
    SELECT source_table, key_text, own.load_date, later.load_date AS load_end_date, topic, seq,
           greatest(own.received_at, later.received_at) AS known_from,
           min(later.received_at) OVER (PARTITION BY topic, seq ORDER BY later.n
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS known_to
    FROM numbered AS own JOIN followers AS later USING (source_table, key_text)
    WHERE own.n < later.n AND operation <> 'delete'
)
SELECT source_table, key_text, load_date, load_end_date, topic, seq, min(known_from) AS known_from,
       if(bool_or(known_to IS NULL), NULL, max(known_to)) AS known_to
FROM successions
WHERE (known_from < known_to OR known_to IS NULL) AND load_end_date IS DISTINCT FROM load_date
GROUP BY ALL
