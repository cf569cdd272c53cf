-- The links. In key_format, {0} is the owner's key text, {1} the parent's, and {2} and {3} are
-- the padded ticket_no and the flight_id. A link without a column points to its owner's key.
SELECT *
FROM (VALUES
    ('link_tickets_bookings', 'tickets', 'bookings', 'book_ref', 6, '{0}|{1}'),
    ('link_seats_aircrafts_data', 'seats', 'aircrafts', 'aircraft_code', 3, '{0}|{1}'),
    ('link_flights_airport_data_departure', 'flights', 'airports', 'departure_airport', 3,
        '{0}|{1}'),
    ('link_flights_airport_data_arrival', 'flights', 'airports', 'arrival_airport', 3, '{0}|{1}'),
    ('link_flights_aircrafts_data', 'flights', 'aircrafts', 'aircraft_code', 3, '{0}|{1}'),
    ('link_ticket_flights_tickets', 'ticket_flights', 'tickets', 'ticket_no', 13, '{0}|{1}'),
    ('link_flights_ticket_flights', 'ticket_flights', 'flights', 'flight_id', NULL, '{1}|{0}'),
    ('link_ticket_flights_boarding_passes', 'boarding_passes', 'ticket_flights', '', NULL,
        '{2}|{3}')
) AS declared(link_table, source_table, parent_table, column_name, width, key_format)
