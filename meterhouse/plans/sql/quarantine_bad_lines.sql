-- uses: lines_by_name
SELECT file_name, line_number, reason, if(reason = 'bad_value', malformed, NULL)
    AS column_name, line_text
FROM lines_by_name
WHERE reason IS NOT NULL
