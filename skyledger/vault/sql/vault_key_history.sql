WITH loaded AS (
    SELECT * FROM changes
    WHERE received_at < TIMESTAMPTZ '2025-04-30 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY source_table, key_text, load_date
                               ORDER BY ts_ms DESC, seq DESC, topic DESC) = 1
), dated AS (
    SELECT *, lead(load_date) OVER (PARTITION BY source_table, key_text ORDER BY load_date)
                  AS load_end_date
    FROM loaded
    QUALIFY operation <> 'delete'
), stored AS (
    SELECT source_table, key_text, vault_table, load_date, load_end_date,
           if(kind IN ('char', 'text', 'json'), fields[column_name], NULL) AS text_value,
           if(kind IN ('int', 'bigint', 'money', 'double'), fields[column_name], NULL)::DOUBLE
               AS number_value,
           if(kind = 'time', fields[column_name], NULL)::TIMESTAMPTZ AS time_value
    FROM dated
    JOIN vault_names USING (source_table)
    JOIN source_columns USING (source_table, column_name)
    UNION ALL BY NAME
    SELECT source_table, key_text, link_table AS vault_table, load_date, load_end_date,
           md5(coalesce(rpad(fields[column_name], width, ' '), fields[column_name], key_text))
               AS text_value
    FROM dated JOIN link_names USING (source_table)
    UNION ALL BY NAME
    SELECT source_table, key_text, vault_table, min(load_date) AS load_date
    FROM loaded JOIN vault_names USING (source_table)
    WHERE column_name IS NULL
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT source_table, key_text FROM changes
      WHERE received_at >= TIMESTAMPTZ '2025-04-30 00:00:00Z')
LEFT JOIN stored USING (source_table, key_text)
