-- uses: timed_trips
SELECT year(pickup_datetime)::INT AS pickup_year, pickup_location_id, dropoff_location_id,
       count(*) AS trip_count,
       quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds
FROM timed_trips
WHERE seconds > 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
