-- Each message with its fault, its key text, and its row and old row as maps of canonical text.
SELECT e.* EXCLUDE (fault), v.key_text, v.fields, v.old_fields,
       CASE WHEN e.fault IS NOT NULL THEN e.fault
            WHEN NOT if(operation = 'delete', key_fits, row_fits) THEN 'bad_row' END AS fault
FROM envelopes AS e
LEFT JOIN (
    SELECT topic, seq,
           bool_and(fits) FILTER (side = 'row') AS row_fits,
           bool_and(fits) FILTER (side = 'row' AND key_position > 0) AS key_fits,
           string_agg(if(kind = 'char', rpad(value, width, ' '), value), ',' ORDER BY key_position)
               FILTER (side = 'row' AND key_position > 0) AS key_text,
           map_from_entries(list((column_name, value) ORDER BY column_name)
               FILTER (side = 'row')) AS fields,
           map_from_entries(list((column_name, value) ORDER BY column_name)
               FILTER (side = 'old')) AS old_fields
    FROM image_values
    GROUP BY topic, seq
) AS v USING (topic, seq)
