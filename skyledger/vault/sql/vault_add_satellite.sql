SELECT hash_key, load_date, load_end_date, source_table AS record_source,
       CASE WHEN json_type(image, '$.edited_by') = 'VARCHAR'
            THEN json_extract_string(image, '$.edited_by') END AS edited_by
FROM versions
WHERE source_table = 'tickets'
