SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['ticket_no'] AS ticket_no,
       fields['flight_id']::BIGINT AS flight_id,
       fields['fare_conditions'] AS fare_conditions,
       fields['amount']::DECIMAL(10, 2) AS amount,
       md5(key_text || '|' || rpad(ticket_no, 13, ' ')) AS ticket_link_key,
       md5(flight_id || '|' || key_text) AS flight_link_key,
       md5(rpad(ticket_no, 13, ' ')) AS ticket_hash_key,
       md5(flight_id::VARCHAR) AS flight_hash_key
FROM versions
WHERE source_table = 'ticket_flights'
