SELECT book_ref, load_date, load_end_date, book_date, total_amount,
       coalesce(load_end_date > TIMESTAMPTZ '2025-04-01 00:00:00Z', TRUE) AS still_valid
FROM vault_bookings
WHERE load_date < TIMESTAMPTZ '2025-04-01 00:00:00Z'
QUALIFY load_date = max(load_date) OVER (PARTITION BY book_ref)
