SELECT f.flight_id, days_before::INTEGER AS days_before, count(amount) AS segments_held,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue_held
FROM (
    SELECT flight_id, days_before, scheduled_departure - to_hours(24 * days_before) AS seen_at
    FROM vault_flights, generate_series(0, 28) AS days(days_before)
    WHERE load_end_date IS NULL
) AS f
LEFT JOIN vault_ticket_flights AS s
    ON s.flight_id = f.flight_id
    AND load_date <= seen_at AND seen_at < coalesce(load_end_date, 'infinity')
GROUP BY ALL
