-- Each field of each line that has as many fields as its header; null if it is empty.
-- uses: file_lines
SELECT service, file_name, line_id,
       generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS text
FROM file_lines
WHERE len(fields) = len(names)
