-- uses: staged_trips
SELECT trip_id, service_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, passenger_count, trip_distance, fare_amount, total_amount
FROM staged_trips
