WITH repairs AS (
    SELECT source_table, key_text, TIMESTAMPTZ '2025-04-24 00:00:00Z' AS load_date,
           CASE problem WHEN 'missing_in_vault' THEN 'insert'
                        WHEN 'missing_in_source' THEN 'delete'
                        ELSE 'update' END AS operation
    FROM source_vault_reconcile
), merged AS (
    SELECT source_table, key_text, load_date, operation, NULL AS repair FROM counted_changes
    UNION ALL
    SELECT *, operation
    FROM repairs ANTI JOIN counted_changes USING (source_table, key_text, load_date)
)
SELECT source_table, key_text, load_date,
       lead(load_date) OVER (PARTITION BY source_table, key_text ORDER BY load_date)
           AS load_end_date,
       min(load_date) OVER (PARTITION BY source_table, key_text) AS hub_load_date,
       max(repair) OVER (PARTITION BY source_table, key_text) AS repair
FROM merged
QUALIFY operation <> 'delete'
