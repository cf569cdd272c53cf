WITH movements AS (
    SELECT coalesce(n.load_date, o.load_end_date)::DATE AS movement_date,
           if(o.amount IS NULL, n.amount, 0) AS sold,
           coalesce(n.amount - o.amount, 0) AS repriced,
           if(n.amount IS NULL, o.amount, 0) AS cancelled
    FROM vault_ticket_flights AS n
    FULL JOIN vault_ticket_flights AS o ON o.hash_key = n.hash_key AND o.load_end_date = n.load_date
    WHERE movement_date IS NOT NULL
)
SELECT movement_date, sum(sold)::DECIMAL(20, 2) AS sold, sum(repriced)::DECIMAL(20, 2) AS repriced,
       sum(cancelled)::DECIMAL(20, 2) AS cancelled,
       (sum(sum(sold + repriced - cancelled)) OVER (ORDER BY movement_date))::DECIMAL(20, 2)
           AS balance
FROM movements
GROUP BY movement_date
