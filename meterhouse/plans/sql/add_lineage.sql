-- uses: lines_by_name
SELECT file_name[:-4] AS filename, count(line_id) - count(reason) AS row_count,
       count(reason) AS bad_lines
FROM trip_files
LEFT JOIN lines_by_name USING (file_name)
GROUP BY file_name
