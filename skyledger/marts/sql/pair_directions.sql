SELECT a.airport_code, b.airport_code AS linked_airport_code,
       o.flight_date AS date_out, o.flights_count AS flights_out,
       o.passengers_count AS passengers_out,
       i.flight_date AS date_in, i.flights_count AS flights_in,
       i.passengers_count AS passengers_in
FROM airports AS a
JOIN airports AS b ON a.airport_code < b.airport_code
LEFT JOIN route_day_totals AS o
    ON o.departure_airport = a.airport_code AND o.arrival_airport = b.airport_code
LEFT JOIN route_day_totals AS i
    ON i.departure_airport = b.airport_code AND i.arrival_airport = a.airport_code
WHERE flights_out IS NOT NULL OR flights_in IS NOT NULL
