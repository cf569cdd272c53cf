SELECT link_table, source_table, parent_table, hash_key, key_text, load_date, load_end_date,
       coalesce(rpad(fields[column_name], width, ' '), fields[column_name], key_text) AS parent_key,
       md5(format(key_format, key_text, parent_key,
           rpad(coalesce(fields['ticket_no'], ''), 13, ' '),
                  coalesce(fields['flight_id'], ''))) AS link_key
FROM versions
JOIN link_names USING (source_table)
