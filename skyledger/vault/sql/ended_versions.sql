SELECT v.hash_key, v.source_table, v.load_date, v.load_end_date, c.operation AS ended_by
FROM versions AS v
JOIN counted_changes AS c
    ON c.source_table = v.source_table AND c.hash_key = v.hash_key AND c.load_date = v.load_end_date
