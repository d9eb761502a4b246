-- Each line with its fields by common name, and whether it is bad when read by position.
-- uses: line_fields
SELECT *, len(fields) < cardinality(field) OR is_malformed AS is_bad
FROM file_lines
JOIN (
    SELECT line_id,
           map(list(name), list(text)) AS field,
           bool_or(text IS NOT NULL AND CASE kind
               WHEN 'time' THEN NOT is_time
               WHEN 'number' THEN NOT is_number OR try_cast(text AS DECIMAL(38, 9)) IS NULL
               WHEN 'whole' THEN whole IS NULL AND name != 'trip_type'
               ELSE false
           END) AS is_malformed
    FROM line_fields
    WHERE binding = 'position'
    GROUP BY line_id
) USING (line_id)
