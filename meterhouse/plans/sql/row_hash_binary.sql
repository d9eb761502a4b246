-- uses: hashed_rides
SELECT service, ride.*, key5_hash AS unique_row_id FROM hashed_rides
