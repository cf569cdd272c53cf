SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['book_ref'] AS book_ref,
       fields['book_date']::TIMESTAMPTZ AS book_date,
       fields['total_amount']::DECIMAL(10, 2) AS total_amount
FROM versions
WHERE source_table = 'bookings'
