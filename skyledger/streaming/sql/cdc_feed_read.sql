SELECT topic, count(*) AS deliveries, max(seq) AS last_seq, max(received_at) AS last_received_at
FROM change_feed
GROUP BY topic
