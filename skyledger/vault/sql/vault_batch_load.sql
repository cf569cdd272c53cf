SELECT vault_table, hash_key, min(load_date) AS load_date, NULL::TIMESTAMPTZ AS load_end_date,
       source_table AS record_source
FROM changes JOIN vault_names USING (source_table)
WHERE column_name IS NULL
GROUP BY vault_table, hash_key, source_table
UNION ALL
SELECT vault_table, hash_key, load_date, load_end_date, source_table
FROM versions JOIN vault_names USING (source_table)
WHERE column_name IS NOT NULL
UNION ALL
SELECT link_table, link_key, load_date, load_end_date, source_table
FROM link_rows
