WITH favourites AS (
    SELECT passenger_id,
           first(departure_airport ORDER BY departures DESC, departure_airport)
               AS popular_departure,
           first(arrival_airport ORDER BY arrivals DESC, arrival_airport) AS popular_arrival
    FROM (
        SELECT *, count(*) OVER (PARTITION BY passenger_id, departure_airport) AS departures,
               count(*) OVER (PARTITION BY passenger_id, arrival_airport) AS arrivals
        FROM passenger_segments
    )
    GROUP BY passenger_id
), ranked AS (
    SELECT passenger_id, passenger_name, count(*) AS flights_number, sum(amount) AS spend,
           percent_rank() OVER (ORDER BY sum(amount) DESC) AS p
    FROM passenger_segments
    GROUP BY passenger_id, passenger_name
)
SELECT TIMESTAMP '2025-05-01' AS created_at, passenger_id, passenger_name, flights_number,
       round(spend)::BIGINT AS purchase_sum, popular_departure, popular_arrival,
       CASE WHEN p <= 0.05 THEN '5' WHEN p <= 0.1 THEN '10' WHEN p <= 0.25 THEN '25'
            WHEN p <= 0.5 THEN '50' ELSE '50+' END AS customer_group
FROM ranked
JOIN favourites USING (passenger_id)
