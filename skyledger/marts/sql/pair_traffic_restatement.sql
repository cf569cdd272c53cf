SELECT flight_date, airport_code, linked_airport_code,
       sum(sign * flights_in)::BIGINT AS flights_in_delta,
       sum(sign * flights_out)::BIGINT AS flights_out_delta,
       sum(sign * passengers_in)::BIGINT AS passengers_in_delta,
       sum(sign * passengers_out)::BIGINT AS passengers_out_delta
FROM (SELECT *, if(edition = 'new', 1, -1) AS sign FROM pair_traffic_editions)
WHERE flight_date < DATE '2025-04-22'
GROUP BY ALL
HAVING (flights_in_delta, flights_out_delta, passengers_in_delta, passengers_out_delta)
    <> (0, 0, 0, 0)
