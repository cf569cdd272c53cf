WITH ends AS (
    SELECT unnest([airport_code, linked_airport_code]) AS airport_code, flight_date,
           passengers_in + passengers_out AS carried
    FROM pair_traffic
), days AS (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
               AS flight_date
    FROM ends
), filled AS (
    SELECT airport_code, flight_date, coalesce(sum(carried), 0)::BIGINT AS passengers
    FROM (SELECT DISTINCT airport_code, days.flight_date FROM ends, days)
    LEFT JOIN ends USING (airport_code, flight_date)
    GROUP BY ALL
)
SELECT *,
       (sum(passengers) OVER (PARTITION BY airport_code
                              ORDER BY flight_date ROWS 6 PRECEDING))::BIGINT AS passengers_7d,
       (rank() OVER (PARTITION BY flight_date ORDER BY passengers DESC))::INTEGER AS day_rank
FROM filled
