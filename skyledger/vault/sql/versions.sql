SELECT source_table, hash_key, key_text, hub_load_date, load_date, load_end_date, fields, image
FROM counted_changes
WHERE operation <> 'delete'
