SELECT n.fields['ticket_no'] AS ticket_no, n.load_date AS changed_at, column_name,
       o.fields[column_name] AS old_value, n.fields[column_name] AS new_value
FROM versions AS n
JOIN source_columns USING (source_table)
JOIN versions AS o
    ON o.source_table = n.source_table AND o.hash_key = n.hash_key AND o.load_end_date = n.load_date
WHERE n.source_table = 'tickets' AND old_value IS DISTINCT FROM new_value
