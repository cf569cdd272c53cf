SELECT hash_key AS owner_hash_key, load_date, load_end_date, link_table, link_key,
       parent_table AS other_table, md5(parent_key) AS other_hash_key
FROM link_rows
