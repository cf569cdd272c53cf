SELECT TIMESTAMP '2025-05-01' AS created_at, * EXCLUDE (edition)
FROM pair_traffic_editions
WHERE edition = 'new'
