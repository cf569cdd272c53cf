WITH offered AS (
    SELECT target_table, line_no, string_agg(value, ',' ORDER BY key_position) AS key_value
    FROM upload_values
    WHERE key_position > 0
    GROUP BY target_table, line_no
    HAVING count(value) = count(*)
), held AS (
    SELECT 'flights' AS target_table, flight_id::VARCHAR AS key_value FROM flights
    UNION ALL
    SELECT 'tickets', ticket_no FROM tickets
    UNION ALL
    SELECT 'ticket_flights', ticket_no || ',' || flight_id FROM ticket_flights
)
SELECT target_table, key_value, count(*) AS line_count, min(line_no) AS first_line_no,
       count(held.key_value) > 0 AS in_target
FROM offered
LEFT JOIN held USING (target_table, key_value)
GROUP BY target_table, key_value
HAVING line_count > 1 OR in_target
