-- uses: catch_up_load
SELECT service, file_month, status, rows_inserted, rows_after
FROM catch_up_load
WHERE year(file_month) <= 2020
