WITH RECURSIVE usable AS (
    SELECT * FROM flights
    WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
      AND scheduled_departure >= TIMESTAMPTZ '2025-04-01 00:00:00Z'
), reached(origin, destination, arrival) AS (
    SELECT departure_airport, arrival_airport, scheduled_arrival FROM usable
    UNION
    SELECT origin, arrival_airport, scheduled_arrival
    FROM reached
    JOIN usable
        ON destination = departure_airport AND scheduled_departure >= arrival + INTERVAL 30 MINUTE
)
SELECT origin, destination, min(arrival) AS earliest_arrival
FROM reached
WHERE origin <> destination
GROUP BY ALL
