SELECT airport_code,
       count(*) FILTER (leaves) AS departure_flights_num,
       sum(if(leaves, psngr_num, 0))::BIGINT AS departure_psngr_num,
       count(*) FILTER (NOT leaves) AS arrival_flights_num,
       sum(if(leaves, 0, psngr_num))::BIGINT AS arrival_psngr_num
FROM (
    SELECT unnest([departure_airport, arrival_airport]) AS airport_code,
           unnest([TRUE, FALSE]) AS leaves, psngr_num
    FROM ticketed_flights
)
GROUP BY airport_code
