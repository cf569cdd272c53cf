SELECT last_run AS created_at, pair_traffic.* EXCLUDE (created_at)
FROM pair_traffic
JOIN (VALUES (TIMESTAMP '2025-04-29'), (TIMESTAMP '2025-04-30 06:00:00'), (TIMESTAMP '2025-05-01'))
    AS runs(last_run) ON flight_date = last_run::DATE - 1
