SELECT *, boarded / nullif(seat_count, 0) AS load_factor
FROM (
    SELECT flight_id,
           (SELECT count(*) FROM seats WHERE seats.aircraft_code = f.aircraft_code) AS seat_count,
           count(ticket_no) AS ticketed, count(DISTINCT boarding_no) AS boarded,
           coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM flights AS f
    LEFT JOIN ticket_flights USING (flight_id)
    LEFT JOIN boarding_passes USING (ticket_no, flight_id)
    GROUP BY flight_id, f.aircraft_code
)
