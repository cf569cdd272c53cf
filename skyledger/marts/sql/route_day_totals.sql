SELECT departure_airport, arrival_airport, actual_arrival::DATE AS flight_date,
       count(DISTINCT flight_id) AS flights_count,
       count(DISTINCT (flight_id, boarding_no)) AS passengers_count
FROM boarding_passes
JOIN ticket_flights USING (ticket_no, flight_id)
JOIN flights USING (flight_id)
GROUP BY ALL
