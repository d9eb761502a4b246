-- The non-empty lines after each file's header, split into fields.
SELECT trip_files.*, line_id, line_text,
       file_name[:-4] AS filename,
       1 + row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number,
       string_split(lower(header_line), ',') AS names,
       string_split(line_text, ',') AS fields
FROM trip_file_lines
JOIN trip_files USING (file_name)
QUALIFY line_text != ''
