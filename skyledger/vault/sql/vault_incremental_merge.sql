WITH old_counted AS (
    SELECT * FROM changes
    WHERE received_at < TIMESTAMPTZ '2025-04-24 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY source_table, hash_key, load_date
                               ORDER BY ts_ms DESC, seq DESC, topic DESC) = 1
), old_versions AS (
    SELECT *, lead(load_date) OVER (PARTITION BY source_table, hash_key ORDER BY load_date) AS ends
    FROM old_counted
    QUALIFY operation <> 'delete'
)
SELECT source_table, hash_key, load_date,
       CASE WHEN o.fields IS NULL THEN 'added' WHEN n.fields IS NULL THEN 'removed'
            ELSE 'changed' END AS action,
       o.ends AS old_end_date, n.load_end_date AS new_end_date
FROM old_versions AS o
FULL JOIN versions AS n USING (source_table, hash_key, load_date)
WHERE o.fields IS DISTINCT FROM n.fields OR o.ends IS DISTINCT FROM n.load_end_date
