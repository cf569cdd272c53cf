SELECT * FROM vault_batch_load
