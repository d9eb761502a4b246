-- uses: files_by_position, load_month_partitioned
WITH remaining AS (
    SELECT filename, total_amount
    FROM hashed_rows_by_position
    WHERE filename NOT IN ('yellow_tripdata_2019-09.csv', 'green_tripdata_2020-11.csv')
    QUALIFY rank() OVER (PARTITION BY service, unique_row_id ORDER BY filename) = 1
)
SELECT service, filename,
       (SELECT count(*) FROM hashed_rows_by_position WHERE filename = files.filename) AS batch_rows,
       (SELECT count(*) FROM load_month_partitioned WHERE filename = files.filename) AS rows_before,
       (SELECT count(*) FROM remaining WHERE filename = files.filename) AS rows_after,
       (SELECT sum(total_amount) FROM remaining WHERE filename = files.filename) AS total_after
FROM files_by_position AS files
WHERE outcome = 'loaded'
