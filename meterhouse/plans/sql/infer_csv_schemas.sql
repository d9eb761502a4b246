-- uses: file_cells
SELECT file_name, position::INT AS position, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(text) = count(try_cast(text AS BIGINT)) FILTER (text SIMILAR TO '-?\d+')
                THEN 'bigint'
            WHEN bool_and(text SIMILAR TO '-?(\d+\.?\d*|\.\d+)') THEN 'double'
            WHEN count(text) = count(try_cast(text AS TIMESTAMP))
                FILTER (text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'
                    AND text >= '0001')
                THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(text) AS value_count,
       count(line_id) - count(text) AS null_count
FROM (
    SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
    FROM (SELECT file_name, string_split(header_line, ',') AS names FROM trip_files)
)
LEFT JOIN file_cells USING (file_name, position)
GROUP BY ALL
