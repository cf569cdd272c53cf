WITH originals AS (
    SELECT * FROM changes
    WHERE source_table <> 'seats'
    QUALIFY row_number() OVER (PARTITION BY message ORDER BY seq, topic) = 1
), chained AS (
    SELECT *, coalesce(lag(operation) OVER w <> 'delete', FALSE) AS live, lag(fields) OVER w AS held
    FROM originals
    WINDOW w AS (PARTITION BY source_table, key_text ORDER BY ts_ms, seq, topic)
)
SELECT topic, seq, source_table, key_text,
       CASE WHEN operation = 'insert' AND live THEN 'already_live'
            WHEN operation <> 'insert' AND NOT live THEN 'not_live'
            WHEN operation <> 'insert' AND old_fields IS DISTINCT FROM held THEN 'before_differs'
       END AS problem
FROM chained
WHERE problem IS NOT NULL
