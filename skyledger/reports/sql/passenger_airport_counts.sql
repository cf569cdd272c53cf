SELECT passenger_id, direction, airport_code, count(*) AS segment_count
FROM (
    SELECT passenger_id, unnest(['departure', 'arrival']) AS direction,
           unnest([departure_airport, arrival_airport]) AS airport_code
    FROM ticket_flights
    JOIN tickets USING (ticket_no)
    JOIN flights USING (flight_id)
)
GROUP BY ALL
