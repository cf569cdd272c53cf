SELECT topic, seq, fields['ticket_no'] AS ticket_no, fields['flight_id']::BIGINT AS flight_id,
       received_at, ticket_received_at
FROM changes
LEFT JOIN (
    SELECT fields['ticket_no'] AS parent, min(received_at) AS ticket_received_at
    FROM changes
    WHERE source_table = 'tickets'
    GROUP BY ALL
) ON parent = fields['ticket_no']
WHERE source_table = 'ticket_flights' AND operation = 'insert'
  AND coalesce(ticket_received_at, 'infinity') > received_at
