-- uses: hashed_rows_by_name
SELECT * EXCLUDE (file_month, arrived_at)
FROM hashed_rows_by_name
QUALIFY rank() OVER (PARTITION BY service, unique_row_id ORDER BY file_month) = 1
