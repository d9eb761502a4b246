-- uses: hashed_rows_by_position
SELECT *
FROM hashed_rows_by_position
QUALIFY rank() OVER (PARTITION BY service, unique_row_id ORDER BY filename) = 1
