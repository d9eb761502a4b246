-- Each file, and how its load ends when it is read by position.
-- uses: lines_by_position
SELECT service, file_month, file_name[:-4] AS filename,
       if(file_name IN (SELECT file_name FROM lines_by_position WHERE is_bad), 'failed', 'loaded')
           AS outcome
FROM trip_files
