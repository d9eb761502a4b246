-- uses: hashed_rides
SELECT service, ride.*, fare_amount, trip_distance, key7_hash AS unique_row_id FROM hashed_rides
