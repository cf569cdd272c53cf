SELECT passenger_id, passenger_name, count(*) AS flights_number,
       sum(amount)::DECIMAL(20, 2) AS spend
FROM ticket_flights
JOIN tickets USING (ticket_no)
GROUP BY ALL
