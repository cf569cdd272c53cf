SELECT hash_key, hub_load_date, load_date, load_end_date,
       fields['aircraft_code'] AS aircraft_code,
       fields['model'] AS model,
       fields['range_km']::INTEGER AS range_km
FROM versions
WHERE source_table = 'aircrafts'
