SELECT md5(key_text) AS owner_hash_key, link_table,
       md5(format(key_format, key_text, parent_key,
           rpad(coalesce(fields['ticket_no'], ''), 13, ' '),
                  coalesce(fields['flight_id'], ''))) AS link_key,
       parent_table AS other_table, md5(parent_key) AS other_hash_key
FROM (
    SELECT *,
           coalesce(rpad(fields[column_name], width, ' '), fields[column_name], key_text)
               AS parent_key
    FROM export_rows
    JOIN link_names USING (source_table)
)
