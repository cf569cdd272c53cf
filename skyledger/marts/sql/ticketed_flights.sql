SELECT flights.*, coalesce(psngr_num, 0) AS psngr_num
FROM flights
LEFT JOIN tickets_per_flight USING (flight_id)
