SELECT vault_table, count(hash_key) AS row_count, count(DISTINCT hash_key) AS key_count,
       count(hash_key) FILTER (load_end_date IS NULL) AS open_rows,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (SELECT vault_table FROM vault_names UNION ALL SELECT link_table FROM link_names)
LEFT JOIN vault_batch_load USING (vault_table)
GROUP BY vault_table
