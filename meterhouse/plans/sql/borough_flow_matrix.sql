-- uses: fact_trips, dim_zones
SELECT origin.borough AS pickup_borough,
       destination.borough AS dropoff_borough,
       count(*) FILTER (service_type = 'green') AS green_trips,
       count(*) FILTER (service_type = 'yellow') AS yellow_trips,
       sum(total_amount)::DECIMAL(28, 3) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS share_of_origin
FROM fact_trips
JOIN dim_zones AS origin ON origin.location_id = pickup_location_id
JOIN dim_zones AS destination ON destination.location_id = dropoff_location_id
GROUP BY origin.borough, destination.borough
