SELECT flight_id, actual_arrival, actual_arrival::DATE AS flight_date FROM flights
