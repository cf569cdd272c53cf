SELECT n.link_table, n.key_text AS owner_key, n.load_date AS changed_at,
       o.parent_key AS old_key, n.parent_key AS new_key
FROM link_rows AS n
JOIN link_rows AS o
    ON o.link_table = n.link_table AND o.hash_key = n.hash_key AND o.load_end_date = n.load_date
WHERE o.parent_key <> n.parent_key
