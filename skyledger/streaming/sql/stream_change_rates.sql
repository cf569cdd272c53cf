SELECT source_table, date_trunc('hour', load_date) AS window_start,
       count(*) FILTER (operation = 'insert') AS inserts,
       count(*) FILTER (operation = 'update') AS updates,
       count(*) FILTER (operation = 'delete') AS deletes
FROM changes
GROUP BY ALL
