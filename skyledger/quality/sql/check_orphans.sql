WITH foreign_keys(target_table, column_name, parent) AS (VALUES
    ('flights', 'departure_airport', 'airports'),
    ('flights', 'arrival_airport', 'airports'),
    ('flights', 'aircraft_code', 'aircrafts'),
    ('tickets', 'book_ref', 'bookings'),
    ('ticket_flights', 'ticket_no', 'tickets'),
    ('ticket_flights', 'flight_id', 'flights')
), parent_keys(parent, value) AS (
    SELECT 'airports', airport_code FROM airports
    UNION SELECT 'aircrafts', aircraft_code FROM aircrafts
    UNION SELECT 'bookings', book_ref FROM bookings
    UNION SELECT 'tickets', ticket_no FROM tickets
    UNION SELECT 'tickets', rtrim(ticket_no, ' ') FROM ticket_uploads
    UNION SELECT 'flights', flight_id::VARCHAR FROM flights
    UNION SELECT 'flights', flight_id::VARCHAR FROM flight_uploads
)
SELECT target_table, line_no, column_name, value AS missing_key
FROM upload_values
JOIN foreign_keys USING (target_table, column_name)
ANTI JOIN parent_keys USING (parent, value)
WHERE value IS NOT NULL
