SELECT target_table, line_no, column_name,
       CASE WHEN value IS NULL AND NOT is_nullable THEN 'null'
            WHEN length(value) > width THEN 'too_long'
            WHEN kind = 'json' AND NOT json_valid(value) THEN 'bad_json' END AS violation
FROM upload_values
WHERE violation IS NOT NULL
