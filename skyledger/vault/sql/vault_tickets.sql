SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['ticket_no'] AS ticket_no,
       fields['book_ref'] AS book_ref,
       fields['passenger_id'] AS passenger_id,
       fields['passenger_name'] AS passenger_name,
       fields['contact_data'] AS contact_data,
       md5(key_text || '|' || rpad(book_ref, 6, ' ')) AS booking_link_key,
       md5(rpad(book_ref, 6, ' ')) AS booking_hash_key
FROM versions
WHERE source_table = 'tickets'
