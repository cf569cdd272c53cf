WITH RECURSIVE candidates AS (
    SELECT source_table, key_text, load_date FROM versions
    WHERE load_date <= TIMESTAMPTZ '2025-04-15 00:00:00Z'
      AND coalesce(load_end_date, 'infinity') > TIMESTAMPTZ '2025-04-15 00:00:00Z'
), needs AS (
    SELECT source_table, key_text, parent_table, parent_key
    FROM link_rows SEMI JOIN candidates USING (source_table, key_text, load_date)
), blocked AS (
    SELECT source_table, key_text, parent_table, 'orphan' AS outcome
    FROM needs ANTI JOIN candidates c ON c.source_table = parent_table AND c.key_text = parent_key
    UNION
    SELECT n.source_table, n.key_text, n.parent_table, 'parent_withheld'
    FROM needs n JOIN blocked b ON b.source_table = n.parent_table AND b.key_text = n.parent_key
)
SELECT source_table, key_text, load_date, coalesce(min(outcome), 'restored') AS outcome,
       string_agg(DISTINCT parent_table, ',' ORDER BY parent_table) AS blocked_by
FROM candidates LEFT JOIN blocked USING (source_table, key_text)
GROUP BY ALL
