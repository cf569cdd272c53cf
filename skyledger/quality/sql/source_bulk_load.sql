WITH flight_lines AS (
    SELECT line_no, flight_id AS key,
           CASE WHEN line_no IN (SELECT line_no FROM check_columns WHERE target_table = 'flights')
                    THEN 'bad_column'
                WHEN rtrim(departure_airport, ' ') NOT IN (SELECT airport_code FROM airports)
                  OR rtrim(arrival_airport, ' ') NOT IN (SELECT airport_code FROM airports)
                  OR rtrim(aircraft_code, ' ') NOT IN (SELECT aircraft_code FROM aircrafts)
                    THEN 'orphan'
                WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'duplicate_key' END
                    AS refusal
    FROM flight_uploads
), ticket_lines AS (
    SELECT line_no, rtrim(ticket_no, ' ') AS key,
           CASE WHEN line_no IN (SELECT line_no FROM check_columns WHERE target_table = 'tickets')
                    THEN 'bad_column'
                WHEN rtrim(book_ref, ' ') NOT IN (SELECT book_ref FROM bookings) THEN 'orphan'
                WHEN key IN (SELECT ticket_no FROM tickets) THEN 'duplicate_key' END AS refusal
    FROM ticket_uploads
), segment_lines AS (
    SELECT line_no, rtrim(ticket_no, ' ') || ',' || flight_id AS key,
           CASE WHEN line_no IN (SELECT line_no FROM check_columns
                                 WHERE target_table = 'ticket_flights') THEN 'bad_column'
                WHEN rtrim(ticket_no, ' ') NOT IN (
                         SELECT ticket_no FROM tickets
                         UNION SELECT key FROM ticket_lines WHERE refusal IS NULL)
                  OR flight_id NOT IN (
                         SELECT flight_id FROM flights
                         UNION SELECT key FROM flight_lines WHERE refusal IS NULL) THEN 'orphan'
                WHEN key IN (SELECT ticket_no || ',' || flight_id FROM ticket_flights)
                    THEN 'duplicate_key' END AS refusal
    FROM segment_uploads
)
SELECT target_table, line_no,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN line_no = min(line_no) OVER (PARTITION BY target_table, key, refusal)
                THEN 'accepted'
            ELSE 'duplicate_key' END AS outcome
FROM (
    SELECT 'flights' AS target_table, line_no, key::VARCHAR AS key, refusal FROM flight_lines
    UNION ALL SELECT 'tickets', * FROM ticket_lines
    UNION ALL SELECT 'ticket_flights', * FROM segment_lines
)
