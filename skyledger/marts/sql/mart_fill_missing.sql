SELECT coalesce(date_out, date_in) AS flight_date, airport_code, linked_airport_code,
       coalesce(flights_in, 0) AS flights_in, coalesce(flights_out, 0) AS flights_out,
       coalesce(passengers_in, 0) AS passengers_in, coalesce(passengers_out, 0) AS passengers_out
FROM pair_directions
