SELECT c.source_table, c.hash_key, c.key_text,
       min(c.load_date) AS load_date, max(c.load_date) AS last_load_date,
       count(*) FILTER (operation <> 'delete') AS version_count,
       count(*) FILTER (operation <> 'delete' AND ended.hash_key IS NULL) AS life_count,
       bool_or(operation <> 'delete' AND c.load_end_date IS NULL) AS is_live
FROM counted_changes AS c
LEFT JOIN versions AS ended
    ON (ended.source_table, ended.hash_key) = (c.source_table, c.hash_key)
    AND ended.load_end_date = c.load_date
GROUP BY c.source_table, c.hash_key, c.key_text
