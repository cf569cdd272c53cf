SELECT source_table, hash_key, captured AS load_date,
       lead(captured) OVER (PARTITION BY source_table, hash_key ORDER BY ts_ms) AS load_end_date,
       seq
FROM (
    SELECT *, make_timestamptz(ts_ms * 1000) AS captured
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY source_table, hash_key, ts_ms
                               ORDER BY seq DESC, topic DESC) = 1
)
QUALIFY operation <> 'delete'
