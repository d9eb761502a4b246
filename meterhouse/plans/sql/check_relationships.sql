-- uses: fact_trips
SELECT *
FROM (
    SELECT 'pickup_location_id', trip_id, service_type, pickup_location_id FROM fact_trips
    UNION ALL
    SELECT 'dropoff_location_id', trip_id, service_type, dropoff_location_id FROM fact_trips
) AS ends (column_name, trip_id, service_type, location_id)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
