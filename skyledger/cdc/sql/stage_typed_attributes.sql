SELECT topic, seq, source_table, operation, column_name,
       if(kind IN ('char', 'text'), fields[column_name], NULL) AS text_value,
       if(kind = 'json', fields[column_name], NULL) AS json_value,
       if(kind IN ('int', 'bigint'), fields[column_name], NULL)::BIGINT AS integer_value,
       if(kind = 'money', fields[column_name], NULL)::DECIMAL(10, 2) AS money_value,
       if(kind = 'double', fields[column_name], NULL)::DOUBLE AS double_value,
       if(kind = 'time', fields[column_name], NULL)::TIMESTAMPTZ AS time_value
FROM changes
JOIN source_columns USING (source_table)
WHERE key_position = 0
