-- uses: fact_trips, labelled_zones
SELECT service_type, pickup_month,
       row_number() OVER (
           PARTITION BY service_type, pickup_month
           ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
       )::INT AS route_rank,
       pickup_location_id, dropoff_location_id,
       origin.label AS pickup_loc, destination.label AS dropoff_loc, trip_count
FROM (
    SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           pickup_location_id, dropoff_location_id, count(*) AS trip_count
    FROM fact_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
JOIN labelled_zones AS origin ON origin.locationid = pickup_location_id
JOIN labelled_zones AS destination ON destination.locationid = dropoff_location_id
QUALIFY route_rank <= 10
