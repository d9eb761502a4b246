-- Each line with its fields by common name, and what is wrong with it when read by its header.
-- uses: line_fields
SELECT *,
       CASE WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN malformed IS NOT NULL THEN 'bad_value' END AS reason
FROM file_lines
JOIN (
    SELECT line_id,
           map(list(name), list(text)) AS field,
           min_by(column_name, place) FILTER (text IS NOT NULL AND CASE kind
               WHEN 'time' THEN NOT is_time
               WHEN 'number' THEN NOT is_number
               WHEN 'whole' THEN try_cast(whole AS INT) IS NULL
           END) AS malformed
    FROM line_fields
    WHERE binding = 'name'
    GROUP BY line_id
) USING (line_id)
