WITH marked AS (
    SELECT vault_table, hash_key, load_date, load_end_date,
           lag(load_end_date) OVER w IS DISTINCT FROM load_date
               OR lag(fields[column_name]) OVER w IS DISTINCT FROM fields[column_name] AS starts_run
    FROM versions JOIN vault_names USING (source_table)
    WHERE column_name IS NOT NULL
    WINDOW w AS (PARTITION BY vault_table, hash_key ORDER BY load_date)
), numbered AS (
    SELECT *,
           count_if(starts_run) OVER (PARTITION BY vault_table, hash_key ORDER BY load_date) AS run
    FROM marked
)
SELECT vault_table, hash_key, min(load_date) AS load_date,
       last(load_end_date ORDER BY load_date) AS load_end_date, count(*) AS version_count
FROM numbered
GROUP BY vault_table, hash_key, run
