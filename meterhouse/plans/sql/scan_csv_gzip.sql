SELECT file_name, 1 + count(line_id) AS line_count,
       max(greatest(length(header_line), length(line_text)))::INT AS longest_line
FROM trip_files
LEFT JOIN trip_file_lines USING (file_name)
GROUP BY file_name
