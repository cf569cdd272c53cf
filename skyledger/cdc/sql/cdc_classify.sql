SELECT topic, seq, operation
FROM envelopes
SEMI JOIN cdc_drop_tombstones USING (topic, seq)
