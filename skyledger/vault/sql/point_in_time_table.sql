SELECT midnight::DATE AS snapshot_date, flight_id, hash_key, load_date, status, scheduled_departure
FROM generate_series(TIMESTAMPTZ '2025-03-01 00:00:00Z', TIMESTAMPTZ '2025-05-01 00:00:00Z',
                     INTERVAL 1 DAY) AS calendar(midnight)
JOIN vault_flights ON load_date <= midnight AND midnight < coalesce(load_end_date, 'infinity')
