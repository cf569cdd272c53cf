SELECT hash_key AS ticket_hash_key, load_date, load_end_date, booking_link_key AS link_key,
       booking_hash_key,
       booking_hash_key IN (SELECT hash_key FROM changes WHERE source_table = 'bookings')
           AS booking_in_hub
FROM vault_tickets
