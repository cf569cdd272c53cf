SELECT topic, seq, received_at, fault, deliveries, message
FROM judged_messages
WHERE fault IS NOT NULL
