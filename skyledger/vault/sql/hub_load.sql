SELECT * EXCLUDE (load_end_date)
FROM vault_batch_load
WHERE starts_with(vault_table, 'hub_')
