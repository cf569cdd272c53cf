SELECT ticket_no, t.book_ref, passenger_id, passenger_name, contact_data,
       t.load_date AS valid_since, book_date, total_amount
FROM vault_tickets AS t
LEFT JOIN vault_bookings AS b ON b.book_ref = t.book_ref AND b.load_end_date IS NULL
WHERE t.load_end_date IS NULL
