SELECT * REPLACE (TIMESTAMP '2025-04-24 12:00:00' AS created_at)
FROM mart_full_refresh
WHERE flight_date = DATE '2025-04-23'
