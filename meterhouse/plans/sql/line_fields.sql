-- Each line's field for each standard column, found by name or by position, and the forms it has.
-- uses: file_lines, standard_columns
SELECT * EXCLUDE (found_at, fields),
       nullif(fields[found_at], '') AS text,
       text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' AND text >= '0001'
           AND try_cast(text AS TIMESTAMP) IS NOT NULL AS is_time,
       text SIMILAR TO '-?(\d+\.?\d*|\.\d+)' AS is_number,
       if(text SIMILAR TO '-?(\d+\.?0*|\.0+)', try_cast(text AS BIGINT), NULL) AS whole
FROM (
    SELECT line_id, fields, standard_columns.*,
           unnest(['name', 'position']) AS binding,
           unnest([list_position(names, column_name), place]) AS found_at
    FROM file_lines
    JOIN standard_columns USING (service)
)
