-- Each message once, with the parts of its payload and any fault short of a bad row.
SELECT topic, seq, received_at, message, deliveries,
       body->>'$.payload.source.table' AS source_table,
       CASE WHEN json_type(body, '$.payload.before') = 'OBJECT'
            THEN json_extract(body, '$.payload.before') END AS old_image,
       CASE WHEN json_type(body, '$.payload.after') = 'OBJECT'
            THEN json_extract(body, '$.payload.after') END AS new_image,
       coalesce(new_image, old_image) AS image,
       CASE WHEN image IS NULL THEN NULL
            WHEN old_image IS NULL THEN 'insert'
            WHEN new_image IS NULL THEN 'delete'
            ELSE 'update' END AS operation,
       CASE WHEN json_type(body, '$.payload.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body->>'$.payload.ts_ms' AS BIGINT) END AS ts_ms,
       CASE WHEN message IS NULL THEN 'tombstone'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(body, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            WHEN (source_table IN ('airports', 'aircrafts', 'seats', 'flights', 'bookings',
                                   'tickets', 'ticket_flights', 'boarding_passes')) IS NOT TRUE
                THEN 'other_table'
            WHEN image IS NULL THEN 'no_image'
            WHEN (ts_ms BETWEEN 0 AND 253402300799999) IS NOT TRUE THEN 'bad_time' END AS fault
FROM (
    SELECT topic, seq, received_at, message, count(*) AS deliveries,
           CASE WHEN json_valid(message) THEN message END AS body
    FROM change_feed
    GROUP BY topic, seq, received_at, message
)
