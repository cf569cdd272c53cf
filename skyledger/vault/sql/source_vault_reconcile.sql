WITH loaded AS (
    SELECT * FROM versions
    WHERE load_date <= TIMESTAMPTZ '2025-04-24 00:00:00Z'
      AND coalesce(load_end_date, 'infinity') > TIMESTAMPTZ '2025-04-24 00:00:00Z'
)
SELECT source_table, key_text,
       CASE WHEN v.fields IS NULL THEN 'missing_in_vault'
            WHEN e.fields IS NULL THEN 'missing_in_source'
            ELSE 'differs' END AS problem,
       CASE WHEN problem = 'differs' THEN array_to_string(
           [c FOR c IN map_keys(e.fields) IF e.fields[c] IS DISTINCT FROM v.fields[c]], ',')
       END AS differing_columns
FROM export_rows AS e
FULL JOIN loaded AS v USING (source_table, key_text)
WHERE e.fields IS DISTINCT FROM v.fields
