-- Every row with a vendor in its staged types, with the id of the trip that it is a copy of.
-- uses: delivered
SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           service_type, vendor_id::TEXT, pickup_datetime::TEXT, dropoff_datetime::TEXT,
           pickup_location_id::TEXT, dropoff_location_id::TEXT, passenger_count::TEXT,
           trip_distance::TEXT, fare_amount::TEXT, total_amount::TEXT
       ]], '-')) AS trip_id,
       *
FROM (
    SELECT service AS service_type,
           file_month,
           vendorid AS vendor_id,
           try_cast(ratecodeid AS INT) AS rate_code_id,
           pulocationid AS pickup_location_id,
           dolocationid AS dropoff_location_id,
           pickup_datetime,
           dropoff_datetime,
           store_and_fwd_flag,
           passenger_count::INT AS passenger_count,
           trip_distance::TEXT::DECIMAL(18, 3) AS trip_distance,
           if(service = 'yellow', 1, try_cast(trip_type AS INT)) AS trip_type,
           COLUMNS('^(fare_amount|extra|mta_tax|tip_amount|tolls_amount)$')::TEXT::DECIMAL(18, 3),
           if(service = 'yellow', 0, ehail_fee)::TEXT::DECIMAL(18, 3) AS ehail_fee,
           COLUMNS('^(improvement_surcharge|total_amount)$')::TEXT::DECIMAL(18, 3),
           try_cast(payment_type AS INT) AS payment_type
    FROM delivered
    WHERE vendorid IS NOT NULL
)
