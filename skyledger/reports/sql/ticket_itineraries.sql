SELECT ticket_no,
       string_agg(departure_airport || '>' || arrival_airport, ',' ORDER BY leg) AS itinerary,
       arg_min(departure_airport, leg) AS origin, arg_max(arrival_airport, leg) AS destination,
       count(*) AS segment_count, count(*) FILTER (connects) AS connections,
       sum(amount)::DECIMAL(20, 2) AS fare
FROM (
    SELECT *, row_number() OVER w AS leg,
           departure_airport = lag(arrival_airport) OVER w
               AND epoch(scheduled_departure) - epoch(lag(scheduled_arrival) OVER w)
                   BETWEEN 0 AND 86400 AS connects
    FROM ticket_flights
    JOIN flights USING (flight_id)
    WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
)
GROUP BY ticket_no
