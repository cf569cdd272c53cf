SELECT hash_key, load_date, load_end_date, 'bookings' AS record_source, total_amount
FROM vault_bookings
