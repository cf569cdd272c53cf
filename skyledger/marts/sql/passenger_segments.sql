SELECT ticket_no, flight_id, passenger_id, passenger_name, amount, departure_airport,
       arrival_airport
FROM vault_ticket_flights AS s
JOIN vault_tickets AS t USING (ticket_no)
JOIN vault_flights AS f USING (flight_id)
WHERE coalesce(s.load_end_date, t.load_end_date, f.load_end_date) IS NULL
