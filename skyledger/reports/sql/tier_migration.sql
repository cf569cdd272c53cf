WITH ranked AS (
    SELECT side, passenger_id, passenger_name, sum(amount)::DECIMAL(20, 2) AS spend,
           percent_rank() OVER (PARTITION BY side ORDER BY sum(amount) DESC) AS p,
           CASE WHEN p <= 0.05 THEN '5' WHEN p <= 0.1 THEN '10' WHEN p <= 0.25 THEN '25'
                WHEN p <= 0.5 THEN '50' ELSE '50+' END AS tier
    FROM vault_ticket_flights AS s
    JOIN vault_tickets AS t USING (ticket_no)
    JOIN vault_flights AS f USING (flight_id)
    JOIN (VALUES ('old', TIMESTAMPTZ '2025-04-01 00:00:00Z'),
                 ('new', TIMESTAMPTZ '2025-05-01 00:00:00Z')) AS times(side, seen_at)
        ON greatest(s.load_date, t.load_date, f.load_date) <= seen_at
        AND seen_at < least(s.load_end_date, t.load_end_date, f.load_end_date, 'infinity')
    GROUP BY side, passenger_id, passenger_name
)
SELECT passenger_id, passenger_name,
       max(spend) FILTER (side = 'old') AS old_spend, max(tier) FILTER (side = 'old') AS old_group,
       max(spend) FILTER (side = 'new') AS new_spend, max(tier) FILTER (side = 'new') AS new_group
FROM ranked
GROUP BY ALL
