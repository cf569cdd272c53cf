WITH flyers AS (
    SELECT popular_departure, round(sum(amount)) AS spend,
           percent_rank() OVER (ORDER BY sum(amount) DESC) <= 0.05 AS is_top
    FROM ticket_flights
    JOIN tickets USING (ticket_no)
    JOIN flights USING (flight_id)
    JOIN favourite_airports USING (passenger_id)
    GROUP BY passenger_id, passenger_name, popular_departure
)
SELECT code AS airport_code, city, traffic.*, home.*
FROM (SELECT airport_code AS code, city FROM airports),
LATERAL (
    SELECT coalesce(sum(if(p.airport_code = code, passengers_out, passengers_in)), 0)::BIGINT
               AS passengers_departed,
           coalesce(sum(if(p.airport_code = code, passengers_in, passengers_out)), 0)::BIGINT
               AS passengers_arrived
    FROM mart_full_refresh AS p
    WHERE code IN (p.airport_code, linked_airport_code)
) AS traffic,
LATERAL (
    SELECT count(*) AS home_flyers, count(*) FILTER (is_top) AS top_flyers,
           coalesce(sum(spend), 0)::BIGINT AS home_spend
    FROM flyers
    WHERE popular_departure = code
) AS home
