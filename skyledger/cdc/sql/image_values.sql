-- Each column of each message's row and old row, as canonical text; null if absent or unfit.
SELECT topic, seq, side, column_name, key_position, kind, width,
       CASE WHEN form = 'VARCHAR' THEN
                CASE WHEN kind = 'char' AND length(rtrim(raw, ' ')) <= width THEN rtrim(raw, ' ')
                     WHEN kind = 'text' AND (length(raw) > width) IS NOT TRUE THEN raw
                     WHEN kind = 'json' AND json_valid(raw) THEN raw
                     WHEN kind = 'time' AND raw LIKE '____-__-__T%'
                         THEN try_cast(raw AS TIMESTAMPTZ)::VARCHAR END
            WHEN form IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                CASE WHEN kind = 'double' THEN raw::DOUBLE::VARCHAR
                     WHEN kind = 'money' AND try_cast(raw AS DECIMAL(10, 2)) = raw::DOUBLE
                         THEN raw::DECIMAL(10, 2)::VARCHAR
                     WHEN kind = 'int' AND form <> 'DOUBLE' THEN try_cast(raw AS INTEGER)::VARCHAR
                     WHEN kind = 'bigint' AND form <> 'DOUBLE'
                         THEN try_cast(raw AS BIGINT)::VARCHAR END END AS value,
       value IS NOT NULL OR (is_nullable AND raw IS NULL) AS fits
FROM (
    SELECT *, json_type(fields, '$.' || column_name) AS form,
           json_extract_string(fields, '$.' || column_name) AS raw
    FROM (
        SELECT topic, seq, source_table,
               unnest(['row', 'old']) AS side, unnest([image, old_image]) AS fields
        FROM envelopes
        WHERE fault IS NULL
    )
    JOIN source_columns USING (source_table)
)
