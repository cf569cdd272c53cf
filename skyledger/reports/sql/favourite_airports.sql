SELECT passenger_id,
       min(airport_code) FILTER (direction = 'departure') AS popular_departure,
       min(airport_code) FILTER (direction = 'arrival') AS popular_arrival
FROM passenger_airport_rank
WHERE airport_rank = 1
GROUP BY passenger_id
