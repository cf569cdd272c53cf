SELECT 'flight' AS subject, flight_id, coalesce(psngr_num, 0) AS psngr_num
FROM flights
LEFT JOIN tickets_per_flight USING (flight_id)
UNION ALL BY NAME
SELECT DISTINCT 'passenger' AS subject, passenger_id, passenger_name,
       popular_departure, popular_arrival, customer_group
FROM tickets
LEFT JOIN favourite_airports USING (passenger_id)
LEFT JOIN spend_tiers USING (passenger_id, passenger_name)
