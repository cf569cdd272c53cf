SELECT topic, received_at::DATE AS received_date, count(DISTINCT seq) AS messages,
       count(DISTINCT seq) FILTER (message IS NULL) AS tombstones,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM change_feed
GROUP BY ALL
