SELECT vault_table, hash_key, TIMESTAMPTZ '2025-04-24 00:00:00Z' AS load_date,
       NULL::TIMESTAMPTZ AS load_end_date, source_table AS record_source
FROM (
    SELECT vault_table, source_table, md5(key_text) AS hash_key
    FROM export_rows JOIN vault_names USING (source_table)
    UNION ALL
    SELECT link_table, source_table, link_key
    FROM stage_link_keys JOIN link_names USING (link_table)
)
