SELECT code AS airport_code,
       (SELECT city FROM vault_airports AS a WHERE a.airport_code = code AND load_end_date IS NULL)
           AS city,
       traffic.*, home.*
FROM (SELECT DISTINCT fields['airport_code'] AS code FROM changes WHERE source_table = 'airports'),
LATERAL (
    SELECT coalesce(sum(if(p.airport_code = code, passengers_out, passengers_in)), 0)::BIGINT
               AS passengers_departed,
           coalesce(sum(if(p.airport_code = code, passengers_in, passengers_out)), 0)::BIGINT
               AS passengers_arrived
    FROM pair_traffic AS p
    WHERE code IN (p.airport_code, linked_airport_code)
) AS traffic,
LATERAL (
    SELECT count(*) AS home_flyers, count(*) FILTER (customer_group = '5') AS top_flyers,
           coalesce(sum(purchase_sum), 0)::BIGINT AS home_spend
    FROM frequent_flyers
    WHERE popular_departure = code
) AS home
