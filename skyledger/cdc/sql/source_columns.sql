-- The columns of the source tables. key_position is 0 outside the key.
SELECT *
FROM (VALUES
    ('airports', 'airport_code', 1, 'char', 3, FALSE),
    ('airports', 'airport_name', 0, 'text', NULL, FALSE),
    ('airports', 'city', 0, 'text', NULL, FALSE),
    ('airports', 'coordinates_lon', 0, 'double', NULL, FALSE),
    ('airports', 'coordinates_lat', 0, 'double', NULL, FALSE),
    ('airports', 'timezone', 0, 'text', NULL, FALSE),
    ('aircrafts', 'aircraft_code', 1, 'char', 3, FALSE),
    ('aircrafts', 'model', 0, 'json', NULL, FALSE),
    ('aircrafts', 'range_km', 0, 'int', NULL, FALSE),
    ('seats', 'aircraft_code', 1, 'char', 3, FALSE),
    ('seats', 'seat_no', 2, 'text', 4, FALSE),
    ('seats', 'fare_conditions', 0, 'text', 10, FALSE),
    ('flights', 'flight_id', 1, 'bigint', NULL, FALSE),
    ('flights', 'flight_no', 0, 'char', 6, FALSE),
    ('flights', 'scheduled_departure', 0, 'time', NULL, FALSE),
    ('flights', 'scheduled_arrival', 0, 'time', NULL, FALSE),
    ('flights', 'departure_airport', 0, 'char', 3, FALSE),
    ('flights', 'arrival_airport', 0, 'char', 3, FALSE),
    ('flights', 'status', 0, 'text', 20, FALSE),
    ('flights', 'aircraft_code', 0, 'char', 3, FALSE),
    ('flights', 'actual_departure', 0, 'time', NULL, TRUE),
    ('flights', 'actual_arrival', 0, 'time', NULL, TRUE),
    ('bookings', 'book_ref', 1, 'char', 6, FALSE),
    ('bookings', 'book_date', 0, 'time', NULL, FALSE),
    ('bookings', 'total_amount', 0, 'money', NULL, FALSE),
    ('tickets', 'ticket_no', 1, 'char', 13, FALSE),
    ('tickets', 'book_ref', 0, 'char', 6, FALSE),
    ('tickets', 'passenger_id', 0, 'text', 20, FALSE),
    ('tickets', 'passenger_name', 0, 'text', NULL, FALSE),
    ('tickets', 'contact_data', 0, 'json', NULL, TRUE),
    ('ticket_flights', 'ticket_no', 1, 'char', 13, FALSE),
    ('ticket_flights', 'flight_id', 2, 'bigint', NULL, FALSE),
    ('ticket_flights', 'fare_conditions', 0, 'text', 10, FALSE),
    ('ticket_flights', 'amount', 0, 'money', NULL, FALSE),
    ('boarding_passes', 'ticket_no', 1, 'char', 13, FALSE),
    ('boarding_passes', 'flight_id', 2, 'bigint', NULL, FALSE),
    ('boarding_passes', 'boarding_no', 0, 'int', NULL, FALSE),
    ('boarding_passes', 'seat_no', 0, 'text', 4, FALSE)
) AS declared(source_table, column_name, key_position, kind, width, is_nullable)
