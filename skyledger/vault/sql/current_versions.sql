SELECT * FROM vault_batch_load WHERE load_end_date IS NULL AND vault_table NOT LIKE 'hub%'
