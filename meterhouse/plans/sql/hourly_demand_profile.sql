-- uses: fact_trips, dim_zones
WITH ends (location_id, time, is_pickup) AS (
    SELECT pickup_location_id, pickup_datetime, true FROM fact_trips
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, false FROM fact_trips
), grid AS (
    SELECT *, unnest(range(24))::INT AS hour
    FROM (SELECT location_id, unnest(range(1, 8))::INT AS weekday FROM dim_zones)
)
SELECT location_id, weekday, hour,
       count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs,
       dropoffs - pickups AS net_inflow
FROM grid
LEFT JOIN (SELECT *, isodow(time) AS weekday, hour(time) AS hour FROM ends)
    USING (location_id, weekday, hour)
GROUP BY location_id, weekday, hour
