SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['aircraft_code'] AS aircraft_code,
       fields['seat_no'] AS seat_no,
       fields['fare_conditions'] AS fare_conditions,
       md5(key_text || '|' || rpad(aircraft_code, 3, ' ')) AS aircraft_link_key,
       md5(rpad(aircraft_code, 3, ' ')) AS aircraft_hash_key
FROM versions
WHERE source_table = 'seats'
