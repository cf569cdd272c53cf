SELECT TIMESTAMP '2025-04-25' AS created_at, flight_date,
       least(departure_airport, arrival_airport) AS airport_code,
       greatest(departure_airport, arrival_airport) AS linked_airport_code,
       sum(if(departure_airport > arrival_airport, flights_count, 0))::BIGINT AS flights_in,
       sum(if(departure_airport < arrival_airport, flights_count, 0))::BIGINT AS flights_out,
       sum(if(departure_airport > arrival_airport, passengers_count, 0))::BIGINT AS passengers_in,
       sum(if(departure_airport < arrival_airport, passengers_count, 0))::BIGINT AS passengers_out
FROM route_day_totals
WHERE flight_date IS NOT NULL AND departure_airport <> arrival_airport
  AND departure_airport IN (SELECT a.airport_code FROM airports AS a)
  AND arrival_airport IN (SELECT a.airport_code FROM airports AS a)
GROUP BY ALL
