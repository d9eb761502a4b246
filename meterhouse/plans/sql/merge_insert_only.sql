-- uses: hashed_rides
SELECT service, key5_hash AS unique_row_id, * EXCLUDE (service, ride, key5_hash, key7_hash),
       pickup_datetime::DATE AS pickup_date
FROM hashed_rides
QUALIFY rank() OVER (PARTITION BY service, key5_hash ORDER BY year(file_month) >= 2020) = 1
