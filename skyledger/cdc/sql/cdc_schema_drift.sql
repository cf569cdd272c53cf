WITH compared AS (
    SELECT source_table, to_timestamp(ts_ms // 1000) AS load_date,
           json_keys(image) AS sent, declared
    FROM envelopes
    JOIN (SELECT source_table, list(column_name) AS declared FROM source_columns GROUP BY ALL)
        USING (source_table)
    WHERE fault IS NULL
), findings AS (
    SELECT *, 'unknown' AS kind FROM compared, unnest(sent) AS f(field_name)
    WHERE NOT list_contains(declared, field_name)
    UNION ALL
    SELECT *, 'missing' FROM compared, unnest(declared) AS f(field_name)
    WHERE NOT list_contains(sent, field_name)
)
SELECT source_table, field_name, kind, count(*) AS messages,
       min(load_date) AS first_seen, max(load_date) AS last_seen
FROM findings
GROUP BY ALL
