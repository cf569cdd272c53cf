SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['flight_id']::BIGINT AS flight_id,
       fields['flight_no'] AS flight_no,
       fields['scheduled_departure']::TIMESTAMPTZ AS scheduled_departure,
       fields['scheduled_arrival']::TIMESTAMPTZ AS scheduled_arrival,
       fields['departure_airport'] AS departure_airport,
       fields['arrival_airport'] AS arrival_airport,
       fields['status'] AS status,
       fields['aircraft_code'] AS aircraft_code,
       fields['actual_departure']::TIMESTAMPTZ AS actual_departure,
       fields['actual_arrival']::TIMESTAMPTZ AS actual_arrival,
       md5(key_text || '|' || rpad(departure_airport, 3, ' ')) AS departure_link_key,
       md5(key_text || '|' || rpad(arrival_airport, 3, ' ')) AS arrival_link_key,
       md5(key_text || '|' || rpad(aircraft_code, 3, ' ')) AS aircraft_link_key,
       md5(rpad(departure_airport, 3, ' ')) AS departure_hash_key,
       md5(rpad(arrival_airport, 3, ' ')) AS arrival_hash_key,
       md5(rpad(aircraft_code, 3, ' ')) AS aircraft_hash_key
FROM versions
WHERE source_table = 'flights'
