SELECT airport_code,
       count(DISTINCT flight_id) FILTER (departure_airport = airport_code) AS departure_flights_num,
       count(ticket_no) FILTER (departure_airport = airport_code) AS departure_psngr_num,
       count(DISTINCT flight_id) FILTER (arrival_airport = airport_code) AS arrival_flights_num,
       count(ticket_no) FILTER (arrival_airport = airport_code) AS arrival_psngr_num
FROM airports
LEFT JOIN flights ON airport_code IN (departure_airport, arrival_airport)
LEFT JOIN ticket_flights USING (flight_id)
GROUP BY airport_code
