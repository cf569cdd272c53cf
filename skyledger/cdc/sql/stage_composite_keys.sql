SELECT 'seats' AS source_table, aircraft_code AS part_1, seat_no AS part_2,
       rpad(aircraft_code, 3, ' ') || ',' || seat_no AS key_text
FROM seats
UNION ALL
SELECT 'ticket_flights', ticket_no, flight_id::VARCHAR, rpad(ticket_no, 13, ' ') || ',' || flight_id
FROM ticket_flights
UNION ALL
SELECT 'boarding_passes', ticket_no, flight_id::VARCHAR,
       rpad(ticket_no, 13, ' ') || ',' || flight_id
FROM boarding_passes
