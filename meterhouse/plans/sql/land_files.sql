-- uses: scheduled_months
SELECT service, file_month, filename,
       if(file_name IS NULL, 'missing', 'landed') AS status,
       (strlen(header_line) + 1 + coalesce(sum(strlen(line_text) + 1), 0))::BIGINT AS csv_bytes,
       if(file_name IS NULL, NULL, 1 + count(line_id)) AS line_count
FROM scheduled_months
LEFT JOIN trip_files USING (service, file_month)
LEFT JOIN trip_file_lines USING (file_name)
WHERE year(file_month) <= 2020
GROUP BY service, file_month, filename, file_name, header_line
