WITH routes AS (
    SELECT departure_airport AS origin, arrival_airport AS destination, count(*) AS flown
    FROM flights
    GROUP BY ALL
)
SELECT a.airport_code, b.airport_code AS linked_airport_code,
       coalesce(o.flown, 0) AS flights_out, coalesce(i.flown, 0) AS flights_in
FROM airports AS a
JOIN airports AS b ON a.airport_code < b.airport_code
LEFT JOIN routes AS o ON o.origin = a.airport_code AND o.destination = b.airport_code
LEFT JOIN routes AS i ON i.origin = b.airport_code AND i.destination = a.airport_code
