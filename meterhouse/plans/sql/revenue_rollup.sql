-- uses: fact_trips, dim_zones
SELECT (4 - grouping(service_type) - grouping(pickup_year) - grouping(borough)
          - grouping(pickup_location_id))::INT AS level,
       service_type, pickup_year, borough, pickup_location_id,
       count(*) AS trip_count,
       sum(total_amount)::DECIMAL(28, 3) AS total_amount
FROM (SELECT *, year(pickup_datetime)::INT AS pickup_year FROM fact_trips)
LEFT JOIN dim_zones ON location_id = pickup_location_id
GROUP BY ROLLUP (service_type, pickup_year, borough, pickup_location_id)
HAVING trip_count > 0
