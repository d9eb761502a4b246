-- uses: load_month_partitioned, dim_zones
SELECT date_trunc('month', pickup_datetime)::DATE AS revenue_month,
       pickup_location_id, service AS service_type, borough, zone,
       count(*) AS trip_count,
       sum(fare)::DECIMAL(28, 3) AS fare_amount,
       sum(tip)::DECIMAL(28, 3) AS tip_amount,
       sum(total)::DECIMAL(28, 3) AS total_amount
FROM (
    SELECT service, vendorid::BIGINT, pickup_datetime, dropoff_datetime,
           pulocationid::BIGINT AS pickup_location_id, dolocationid::BIGINT, passenger_count,
           round(trip_distance, 3), round(fare_amount, 3) AS fare, round(total_amount, 3) AS total,
           min(round(tip_amount, 3)) AS tip
    FROM load_month_partitioned
    WHERE vendorid IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN dim_zones ON location_id = pickup_location_id
GROUP BY ALL
