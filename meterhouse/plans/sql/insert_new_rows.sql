-- uses: hashed_rides
SELECT service, key7_hash AS unique_row_id, * EXCLUDE (service, ride, key5_hash, key7_hash)
FROM hashed_rides
QUALIFY rank() OVER (PARTITION BY service, key7_hash ORDER BY year(file_month) >= 2020) = 1
