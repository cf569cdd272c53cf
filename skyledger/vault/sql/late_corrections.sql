WITH valid AS (
    SELECT *, known_from <= TIMESTAMPTZ '2025-04-01 00:00:00Z'
              AND coalesce(known_to > TIMESTAMPTZ '2025-04-01 00:00:00Z', TRUE) AS was_reported
    FROM vault_bitemporal_history
    WHERE load_date <= TIMESTAMPTZ '2025-04-01 00:00:00Z'
      AND coalesce(load_end_date > TIMESTAMPTZ '2025-04-01 00:00:00Z', TRUE)
)
SELECT source_table, key_text,
       CASE WHEN reported.seq IS NULL THEN 'missed'
            WHEN actual.seq IS NULL THEN 'deleted'
            ELSE 'outdated' END AS correction,
       reported.load_date AS reported_load_date, actual.load_date
FROM (SELECT * FROM valid WHERE was_reported) AS reported
FULL JOIN (SELECT * FROM valid WHERE known_to IS NULL) AS actual USING (source_table, key_text)
WHERE reported.seq IS DISTINCT FROM actual.seq OR reported.topic IS DISTINCT FROM actual.topic
