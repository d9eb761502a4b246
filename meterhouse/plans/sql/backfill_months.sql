-- uses: hashed_rows_by_position
SELECT * EXCLUDE (service)
FROM hashed_rows_by_position
WHERE service = 'green'
QUALIFY rank() OVER (PARTITION BY unique_row_id ORDER BY filename LIKE '%2019-%', filename) = 1
