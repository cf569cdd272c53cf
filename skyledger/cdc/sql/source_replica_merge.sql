WITH deciding AS (
    SELECT fields['ticket_no'] AS ticket_no, fields['flight_id']::BIGINT AS flight_id,
           fields['fare_conditions'] AS fare_conditions, fields['amount']::DECIMAL(10, 2) AS amount,
           load_date AS changed_at, operation
    FROM changes
    WHERE source_table = 'ticket_flights' AND ts_ms > epoch_ms(TIMESTAMP '2025-04-24')
    QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY ts_ms DESC, seq DESC, topic DESC) = 1
)
SELECT * EXCLUDE (operation) FROM deciding WHERE operation <> 'delete'
UNION ALL
SELECT *, NULL FROM ticket_flights ANTI JOIN deciding USING (ticket_no, flight_id)
