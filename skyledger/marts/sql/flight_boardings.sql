SELECT flight_id, actual_arrival, departure_airport, arrival_airport, boarding_no
FROM vault_boarding_passes AS p
JOIN vault_ticket_flights AS s USING (ticket_no, flight_id)
JOIN vault_flights AS f USING (flight_id)
WHERE coalesce(p.load_end_date, s.load_end_date, f.load_end_date) IS NULL
