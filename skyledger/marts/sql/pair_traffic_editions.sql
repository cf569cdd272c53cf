-- The pair mart from the changes received before 2025-04-22 ('old') and from all ('new').
WITH latest AS (
    SELECT edition, source_table, key_text, operation, fields
    FROM changes, (VALUES ('old'), ('new')) AS editions(edition)
    WHERE edition = 'new' OR received_at < TIMESTAMPTZ '2025-04-22 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY edition, source_table, key_text
                               ORDER BY ts_ms DESC, seq DESC, topic DESC) = 1
), live AS (
    SELECT * FROM latest WHERE operation <> 'delete'
), hub AS (
    SELECT edition, fields['airport_code'] AS code FROM latest WHERE source_table = 'airports'
), flown AS (
    SELECT f.edition, f.key_text, f.fields['actual_arrival']::TIMESTAMPTZ::DATE AS flight_date,
           f.fields['departure_airport'] AS origin, f.fields['arrival_airport'] AS destination,
           count(DISTINCT p.fields['boarding_no']) AS passengers
    FROM live AS p
    JOIN live AS s USING (edition, key_text)
    JOIN live AS f ON f.edition = p.edition AND f.key_text = p.fields['flight_id']
    WHERE p.source_table = 'boarding_passes' AND s.source_table = 'ticket_flights'
      AND f.source_table = 'flights'
    GROUP BY ALL
)
SELECT flown.edition, flight_date,
       least(origin, destination) AS airport_code,
       greatest(origin, destination) AS linked_airport_code,
       count(*) FILTER (origin > destination) AS flights_in,
       count(*) FILTER (origin < destination) AS flights_out,
       sum(if(origin > destination, passengers, 0))::BIGINT AS passengers_in,
       sum(if(origin < destination, passengers, 0))::BIGINT AS passengers_out
FROM flown
JOIN hub AS d ON d.edition = flown.edition AND d.code = origin
JOIN hub AS a ON a.edition = flown.edition AND a.code = destination
WHERE flight_date IS NOT NULL AND origin <> destination
GROUP BY ALL
