SELECT topic, source_table, operation, count(*) AS count
FROM changes
GROUP BY ALL
