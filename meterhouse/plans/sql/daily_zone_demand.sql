-- Every zone's pickups on every day of the warehouse's years.
-- uses: fact_trips, dim_zones
SELECT location_id, day, count(trip_id) AS trip_count
FROM (
    SELECT location_id,
           unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE
               AS day
    FROM dim_zones
)
LEFT JOIN fact_trips ON pickup_location_id = location_id AND pickup_datetime::DATE = day
GROUP BY ALL
