SELECT hash_key AS hub_flights_hash_key, load_date, load_end_date, 'flights' AS record_source,
       actual_arrival
FROM vault_flights
