-- uses: fact_trips
WITH RECURSIVE links AS (
    SELECT one.trip_id, other.trip_id AS partner
    FROM fact_trips AS one
    JOIN fact_trips AS other USING (service_type, vendor_id, pickup_location_id,
        dropoff_location_id)
    WHERE abs(date_diff('second', one.pickup_datetime, other.pickup_datetime)) <= 5
      AND abs(date_diff('second', one.dropoff_datetime, other.dropoff_datetime)) <= 5
), reached AS (
    SELECT trip_id, partner FROM links
    UNION
    SELECT reached.trip_id, links.partner FROM reached JOIN links ON links.trip_id = reached.partner
)
SELECT trip_id, min(partner) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY trip_id
HAVING cluster_size > 1
