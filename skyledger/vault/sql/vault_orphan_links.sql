SELECT link_table, link_key, l.load_date, l.hash_key AS owner_hash_key,
       md5(parent_key) AS other_hash_key,
       if(p.is_live IS NULL, 'no_hub_row', 'parent_deleted') AS problem
FROM link_rows AS l
LEFT JOIN hub_key_status AS p ON p.source_table = parent_table AND p.key_text = parent_key
WHERE p.is_live IS NULL OR (load_end_date IS NULL AND NOT p.is_live)
