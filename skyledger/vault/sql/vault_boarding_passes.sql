SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['ticket_no'] AS ticket_no,
       fields['flight_id']::BIGINT AS flight_id,
       fields['boarding_no']::INTEGER AS boarding_no,
       fields['seat_no'] AS seat_no,
       md5(rpad(ticket_no, 13, ' ') || '|' || flight_id) AS segment_link_key,
       hash_key AS segment_hash_key
FROM versions
WHERE source_table = 'boarding_passes'
