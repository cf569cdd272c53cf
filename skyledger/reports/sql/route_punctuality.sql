SELECT departure_airport, arrival_airport, count(*) AS flights_count,
       count(*) FILTER (status = 'Cancelled') AS cancelled, count(delay) AS arrived,
       avg((delay <= 15)::INTEGER) AS on_time_share,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM (
    SELECT *, (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 6e7 AS delay
    FROM flights
)
GROUP BY ALL
