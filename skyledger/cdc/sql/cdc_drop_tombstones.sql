SELECT topic, seq, received_at
FROM envelopes
WHERE coalesce(fault, '') NOT IN ('tombstone', 'malformed', 'no_payload')
