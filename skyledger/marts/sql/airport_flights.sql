SELECT airport_code, flight_id
FROM airports
LEFT JOIN flights ON airport_code IN (departure_airport, arrival_airport)
