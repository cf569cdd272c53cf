WITH RECURSIVE routes AS (
    SELECT DISTINCT departure_airport, arrival_airport FROM flights WHERE status <> 'Cancelled'
), reached(origin, destination, legs) AS (
    SELECT *, 1 FROM routes
    UNION
    SELECT origin, arrival_airport, legs + 1
    FROM reached JOIN routes ON destination = departure_airport
    WHERE legs < (SELECT count(DISTINCT departure_airport) FROM routes)
)
SELECT origin, destination, min(legs) AS legs
FROM reached
WHERE origin <> destination
GROUP BY ALL
