SELECT ticket_no, t.load_date, t.book_ref, b.load_date AS booking_load_date, total_amount
FROM vault_tickets AS t
LEFT JOIN vault_bookings AS b
    ON b.book_ref = t.book_ref
    AND b.load_date <= t.load_date AND t.load_date < coalesce(b.load_end_date, 'infinity')
