-- The last change of each key and second, with the key's first and next load date.
SELECT *,
       min(load_date) OVER (PARTITION BY source_table, hash_key) AS hub_load_date,
       lead(load_date) OVER (PARTITION BY source_table, hash_key ORDER BY load_date)
           AS load_end_date
FROM (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY source_table, hash_key, load_date
                               ORDER BY ts_ms DESC, seq DESC, topic DESC) = 1
)
