WITH as_json AS (
    SELECT 'airports' AS source_table, to_json(t) AS line FROM airports AS t
    UNION ALL SELECT 'aircrafts', to_json(t) FROM aircrafts AS t
    UNION ALL SELECT 'seats', to_json(t) FROM seats AS t
    UNION ALL SELECT 'flights', to_json(t) FROM flights AS t
    UNION ALL SELECT 'flights', to_json(t) FROM flight_uploads AS t
    UNION ALL SELECT 'bookings', to_json(t) FROM bookings AS t
    UNION ALL SELECT 'tickets', to_json(t) FROM tickets AS t
    UNION ALL SELECT 'tickets', to_json(t) FROM ticket_uploads AS t
    UNION ALL SELECT 'ticket_flights', to_json(t) FROM ticket_flights AS t
    UNION ALL SELECT 'ticket_flights', to_json(t) FROM segment_uploads AS t
    UNION ALL SELECT 'boarding_passes', to_json(t) FROM boarding_passes AS t
), cells AS MATERIALIZED (
    SELECT * EXCLUDE (line), json_extract_string(line, column_name) AS raw,
           if(kind = 'char', rtrim(raw, ' '), raw) AS value
    FROM (SELECT *, row_number() OVER () AS row_no FROM as_json)
    JOIN source_columns USING (source_table)
), row_keys AS (
    SELECT source_table, string_agg(column_name, ',' ORDER BY key_position) AS column_names,
           if(bool_and(value IS NOT NULL), list(value ORDER BY key_position), NULL) AS parts
    FROM cells WHERE key_position > 0 GROUP BY source_table, row_no
), row_references AS (
    SELECT source_table, column_name AS column_names, parent_table,
           if(value IS NULL, NULL, [value]) AS parts
    FROM cells JOIN link_names USING (source_table, column_name)
    UNION ALL
    SELECT source_table, column_names, 'ticket_flights', parts
    FROM row_keys WHERE source_table = 'boarding_passes'
), verdicts AS (
    SELECT source_table, 'not_null' AS rule, column_name AS column_names, value IS NULL AS broken
    FROM cells WHERE NOT is_nullable
    UNION ALL
    SELECT source_table, 'width', column_name, length(value) > width FROM cells WHERE width > 0
    UNION ALL
    SELECT source_table, 'json', column_name, NOT json_valid(value) FROM cells WHERE kind = 'json'
    UNION ALL
    SELECT source_table, 'key', column_names,
           count(parts) OVER (PARTITION BY source_table, parts) > 1
    FROM row_keys
    UNION ALL
    SELECT source_table, 'reference', column_names, parts IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM row_keys AS k WHERE k.source_table = r.parent_table AND k.parts = r.parts)
    FROM row_references AS r
), loaded AS (
    SELECT source_table, count(*) AS hub_rows
    FROM (
        SELECT source_table,
               list(value ORDER BY key_position) FILTER (key_position > 0) AS parts,
               bool_and(CASE WHEN value IS NULL THEN is_nullable
                             WHEN kind = 'json' THEN json_valid(value)
                             ELSE width IS NULL OR length(value) <= width END) AS is_sound
        FROM cells GROUP BY source_table, row_no
        QUALIFY is_sound AND count(*) OVER (PARTITION BY source_table, parts) = 1
    )
    GROUP BY source_table
)
SELECT source_table, rule, column_names, count(*) AS row_count,
       count(*) FILTER (broken) AS violations, coalesce(any_value(hub_rows), 0) AS hub_rows
FROM verdicts LEFT JOIN loaded USING (source_table)
GROUP BY source_table, rule, column_names
