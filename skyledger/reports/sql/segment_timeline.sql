SELECT ticket_no, flight_id, greatest(s.load_date, t.load_date, f.load_date) AS valid_from,
       least(s.load_end_date, t.load_end_date, f.load_end_date) AS valid_to,
       amount, passenger_name, status, arrival_airport
FROM vault_ticket_flights AS s
JOIN vault_tickets AS t USING (ticket_no)
JOIN vault_flights AS f USING (flight_id)
WHERE valid_from < coalesce(valid_to, 'infinity')
