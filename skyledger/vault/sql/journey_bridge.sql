SELECT s.hash_key AS segment_hash_key, t.hash_key AS ticket_hash_key,
       b.hash_key AS booking_hash_key,
       f.hash_key AS flight_hash_key, d.hash_key AS departure_hash_key,
       a.hash_key AS arrival_hash_key, p.hash_key AS boarding_hash_key
FROM vault_ticket_flights AS s
LEFT JOIN vault_tickets AS t ON t.ticket_no = s.ticket_no AND t.load_end_date IS NULL
LEFT JOIN vault_bookings AS b ON b.book_ref = t.book_ref AND b.load_end_date IS NULL
LEFT JOIN vault_flights AS f ON f.flight_id = s.flight_id AND f.load_end_date IS NULL
LEFT JOIN vault_airports AS d ON d.airport_code = f.departure_airport AND d.load_end_date IS NULL
LEFT JOIN vault_airports AS a ON a.airport_code = f.arrival_airport AND a.load_end_date IS NULL
LEFT JOIN vault_boarding_passes AS p ON p.hash_key = s.hash_key AND p.load_end_date IS NULL
WHERE s.load_end_date IS NULL
