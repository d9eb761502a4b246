-- uses: fact_trips
SELECT pickup_month, service_type, vendor_id, payment_type, vendor_name, payment_type_name,
       count(*) AS trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, service_type) AS share,
       sum(tip_amount) FILTER (tippable) / sum(fare_amount) FILTER (tippable) AS tip_rate
FROM (
    SELECT *,
           date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           fare_amount > 0 AND tip_amount IS NOT NULL AS tippable
    FROM fact_trips
)
GROUP BY pickup_month, service_type, vendor_id, payment_type, vendor_name, payment_type_name
