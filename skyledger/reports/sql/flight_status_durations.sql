SELECT flight_id, status, min(load_date) AS first_entered,
       sum(greatest(0, epoch(coalesce(load_end_date, TIMESTAMPTZ '2025-05-01 00:00:00Z'))
                       - epoch(load_date)))::BIGINT AS total_seconds,
       bool_or(load_end_date IS NULL) AS is_current
FROM vault_flights
GROUP BY ALL
