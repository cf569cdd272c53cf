SELECT * EXCLUDE (created_at)
FROM pair_traffic
