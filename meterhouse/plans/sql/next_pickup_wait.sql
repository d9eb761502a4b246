-- uses: fact_trips
SELECT trip.trip_id, trip.dropoff_location_id, trip.dropoff_datetime,
       next.pickup_datetime AS next_pickup_datetime,
       date_diff('second', trip.dropoff_datetime, next.pickup_datetime) AS wait_seconds
FROM fact_trips AS trip
ASOF LEFT JOIN fact_trips AS next
    ON next.pickup_location_id = trip.dropoff_location_id
   AND next.pickup_datetime > trip.dropoff_datetime
WHERE trip.dropoff_location_id IS NOT NULL AND trip.dropoff_datetime >= trip.pickup_datetime
