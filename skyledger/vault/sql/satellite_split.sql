SELECT vault_table, hash_key AS hub_tickets_hash_key, load_date, fields[column_name] AS value
FROM versions
JOIN vault_names USING (source_table)
WHERE source_table = 'tickets' AND column_name IS NOT NULL
