SELECT flight_id, flight_no, departure_airport, arrival_airport, status, scheduled_departure,
       actual_departure, actual_arrival, load_date AS updated_at
FROM vault_flights
WHERE load_end_date IS NULL
