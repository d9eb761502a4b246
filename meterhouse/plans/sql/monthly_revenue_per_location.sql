-- uses: fact_trips, dim_zones
SELECT date_trunc('month', pickup_datetime)::DATE AS revenue_month,
       pickup_location_id, service_type, borough, zone,
       count(*) AS trip_count,
       sum(fare_amount)::DECIMAL(28, 3) AS fare_amount,
       sum(tip_amount)::DECIMAL(28, 3) AS tip_amount,
       sum(total_amount)::DECIMAL(28, 3) AS total_amount
FROM fact_trips
LEFT JOIN dim_zones ON location_id = pickup_location_id
GROUP BY ALL
