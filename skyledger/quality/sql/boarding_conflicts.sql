SELECT ticket_no, flight_id, 'shared_boarding_no' AS problem, boarding_no, seat_no
FROM boarding_passes
QUALIFY count(*) OVER (PARTITION BY flight_id, boarding_no) > 1
UNION ALL
SELECT ticket_no, flight_id, 'shared_seat', boarding_no, seat_no
FROM boarding_passes
QUALIFY count(*) OVER (PARTITION BY flight_id, seat_no) > 1
UNION ALL
SELECT ticket_no, flight_id, 'unknown_seat', boarding_no, seat_no
FROM boarding_passes
JOIN flights USING (flight_id)
ANTI JOIN seats USING (aircraft_code, seat_no)
