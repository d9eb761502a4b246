-- uses: fact_trips
SELECT *
FROM (
    SELECT unnest([
               if(trip_id IS NULL, 'trip_id', NULL),
               if(service_type IS NULL, 'service_type', NULL),
               if(vendor_id IS NULL, 'vendor_id', NULL),
               if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
               if(total_amount IS NULL, 'total_amount', NULL)
           ]) AS column_name,
           trip_id, service_type, pickup_datetime, total_amount
    FROM fact_trips
)
WHERE column_name IS NOT NULL
