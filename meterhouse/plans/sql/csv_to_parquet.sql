-- uses: file_lines
SELECT file_name,
       if(bool_or(len(fields) != len(names)), 'failed', 'converted') AS status,
       if(status = 'failed', NULL, count(line_id)) AS row_count,
       if(status = 'failed', NULL, len(string_split(header_line, ',')))::INT AS column_count
FROM trip_files
LEFT JOIN file_lines USING (file_name, header_line)
GROUP BY file_name, header_line
