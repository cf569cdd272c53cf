SELECT (3 - grouping(flight_month) - grouping(arrival_airport) - grouping(fare_conditions))::INTEGER
           AS detail_level,
       flight_month, departure_airport, arrival_airport, fare_conditions, count(*) AS segments,
       sum(amount)::DECIMAL(20, 2) AS revenue, count(DISTINCT passenger_id) AS passengers
FROM ticket_flights
JOIN tickets USING (ticket_no)
JOIN (SELECT *, date_trunc('month', scheduled_departure)::DATE AS flight_month FROM flights)
    USING (flight_id)
GROUP BY ROLLUP (flight_month, (departure_airport, arrival_airport), fare_conditions)
HAVING count(*) > 0
