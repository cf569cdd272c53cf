-- Every value of every uploaded line as unpadded text, with its column's rules.
WITH as_json AS (
    SELECT 'flights' AS source_table, line_no, to_json(u) AS line FROM flight_uploads AS u
    UNION ALL
    SELECT 'tickets', line_no, to_json(u) FROM ticket_uploads AS u
    UNION ALL
    SELECT 'ticket_flights', line_no, to_json(u) FROM segment_uploads AS u
)
SELECT source_table AS target_table, line_no, column_name, key_position, kind, width, is_nullable,
       json_extract_string(line, column_name) AS raw,
       if(kind = 'char', rtrim(raw, ' '), raw) AS value
FROM as_json
JOIN source_columns USING (source_table)
