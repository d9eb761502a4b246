-- Each file, and whether it has all standard columns and no bad line.
-- uses: lines_by_name
SELECT *,
       file_name[:-4] AS filename,
       file_name NOT IN (SELECT file_name FROM lines_by_name WHERE reason IS NOT NULL)
           AND list_has_all(string_split(lower(header_line), ','), standard) AS is_sound
FROM trip_files
JOIN (SELECT service, list(column_name) AS standard FROM standard_columns GROUP BY ALL)
    USING (service)
