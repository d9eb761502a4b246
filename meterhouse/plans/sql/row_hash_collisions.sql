-- uses: hashed_rides
SELECT service, profile, unique_row_id,
       count(DISTINCT (ride, fare, distance)) AS distinct_keys,
       count(*) AS row_count,
       min(file_month) AS first_file_month
FROM (
    SELECT service, file_month, 'key5', key5_hash, ride, NULL, NULL FROM hashed_rides
    UNION ALL
    SELECT service, file_month, 'key7', key7_hash, ride, fare_amount, trip_distance
        FROM hashed_rides
) AS hashes (service, file_month, profile, unique_row_id, ride, fare, distance)
GROUP BY ALL
HAVING distinct_keys > 1
