-- The hub and satellites of each source table; column_name is null for the hub.
SELECT DISTINCT source_table, NULL AS column_name,
       'hub_' || source_table || if(source_table IN ('airports', 'aircrafts'), '_data', '')
           AS vault_table
FROM source_columns
UNION ALL
SELECT source_table, column_name,
       'sat_' || CASE source_table WHEN 'airports' THEN 'airport_data'
                                   WHEN 'aircrafts' THEN 'aircrafts_data'
                                   ELSE source_table END || '_' || column_name
FROM source_columns
WHERE key_position = 0
