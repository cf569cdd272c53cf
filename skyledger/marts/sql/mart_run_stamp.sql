SELECT TIMESTAMP '2025-04-24' AS created_at, * FROM airport_traffic
