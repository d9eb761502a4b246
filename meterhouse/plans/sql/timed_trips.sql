-- The fact rows with their duration, and whether both their zones are in the lookup.
-- uses: fact_trips
SELECT *,
       date_diff('second', pickup_datetime, dropoff_datetime) AS seconds,
       pickup_location_id IN (SELECT locationid FROM taxi_zone_lookup)
           AND dropoff_location_id IN (SELECT locationid FROM taxi_zone_lookup) AS in_known_zones
FROM fact_trips
