SELECT flight_link_key AS link_flights_ticket_flights_hash_key, load_date, load_end_date,
       'ticket_flights' AS record_source, hash_key AS hub_ticket_flights_hash_key,
       flight_hash_key AS hub_flights_hash_key
FROM vault_ticket_flights
