-- Every exported row with its key text, and as a map of canonical text.
WITH as_text AS (
    SELECT 'airports' AS source_table, rpad(airport_code, 3, ' ') AS key_text, COLUMNS(*)::VARCHAR
    FROM airports
    UNION ALL BY NAME
    SELECT 'aircrafts' AS source_table, rpad(aircraft_code, 3, ' ') AS key_text, COLUMNS(*)::VARCHAR
    FROM aircrafts
    UNION ALL BY NAME
    SELECT 'seats' AS source_table, rpad(aircraft_code, 3, ' ') || ',' || seat_no AS key_text,
           COLUMNS(*)::VARCHAR
    FROM seats
    UNION ALL BY NAME
    SELECT 'flights' AS source_table, flight_id::VARCHAR AS key_text, COLUMNS(*)::VARCHAR
    FROM flights
    UNION ALL BY NAME
    SELECT 'bookings' AS source_table, rpad(book_ref, 6, ' ') AS key_text, COLUMNS(*)::VARCHAR
    FROM bookings
    UNION ALL BY NAME
    SELECT 'tickets' AS source_table, rpad(ticket_no, 13, ' ') AS key_text, COLUMNS(*)::VARCHAR
    FROM tickets
    UNION ALL BY NAME
    SELECT 'ticket_flights' AS source_table,
           rpad(ticket_no, 13, ' ') || ',' || flight_id AS key_text, COLUMNS(*)::VARCHAR
    FROM ticket_flights
    UNION ALL BY NAME
    SELECT 'boarding_passes' AS source_table,
           rpad(ticket_no, 13, ' ') || ',' || flight_id AS key_text, COLUMNS(*)::VARCHAR
    FROM boarding_passes
)
SELECT source_table, key_text,
       map_from_entries(list((column_name, json_extract_string(to_json(as_text), column_name))
                             ORDER BY column_name)) AS fields
FROM as_text
JOIN source_columns USING (source_table)
GROUP BY source_table, key_text
