SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['airport_code'] AS airport_code,
       fields['airport_name'] AS airport_name,
       fields['city'] AS city,
       fields['coordinates_lon']::DOUBLE AS coordinates_lon,
       fields['coordinates_lat']::DOUBLE AS coordinates_lat,
       fields['timezone'] AS timezone
FROM versions
WHERE source_table = 'airports'
