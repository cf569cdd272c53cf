SELECT source_table, key_text, md5(key_text) AS hash_key
FROM export_rows
