-- uses: lines_by_name
WITH faulty AS (
    SELECT line_id
    FROM line_fields
    WHERE binding = 'name' AND text IS NOT NULL AND CASE
        WHEN kind = 'text' OR name = 'congestion_surcharge' THEN false
        WHEN service = 'green' AND name IN ('ratecodeid', 'trip_type', 'payment_type') THEN false
        WHEN kind = 'time' THEN NOT is_time
        WHEN kind = 'number' THEN NOT is_number OR try_cast(text AS DECIMAL(18, 3)) IS NULL
        WHEN kind = 'whole' OR name = 'ratecodeid' THEN try_cast(whole AS INT) IS NULL
        ELSE whole IS NULL
    END
), good AS (
    SELECT service,
           map(list(name), list(text)) AS texts,
           map(list(name), list(whole)) AS wholes,
           map(list(name), list(try_cast(text AS DECIMAL(18, 3)))) AS amounts
    FROM line_fields
    WHERE binding = 'name'
      AND line_id NOT IN (FROM faulty)
      AND line_id IN (SELECT line_id FROM file_lines WHERE len(fields) = len(names))
    GROUP BY service, line_id
), trips AS (
    SELECT service AS service_type,
           wholes['vendorid'] AS vendor_id,
           min(try_cast(wholes['ratecodeid'] AS INT)) AS rate_code_id,
           wholes['pulocationid'] AS pickup_location_id,
           wholes['dolocationid'] AS dropoff_location_id,
           texts['pickup_datetime']::TIMESTAMP AS pickup_datetime,
           texts['dropoff_datetime']::TIMESTAMP AS dropoff_datetime,
           min(texts['store_and_fwd_flag']) AS store_and_fwd_flag,
           wholes['passenger_count']::INT AS passenger_count,
           amounts['trip_distance'] AS trip_distance,
           min(if(service = 'yellow', 1, try_cast(wholes['trip_type'] AS INT))) AS trip_type,
           amounts['fare_amount'] AS fare_amount,
           min(amounts['extra']) AS extra,
           min(amounts['mta_tax']) AS mta_tax,
           min(amounts['tip_amount']) AS tip_amount,
           min(amounts['tolls_amount']) AS tolls_amount,
           min(if(service = 'yellow', 0, amounts['ehail_fee'])) AS ehail_fee,
           min(amounts['improvement_surcharge']) AS improvement_surcharge,
           amounts['total_amount'] AS total_amount,
           min(try_cast(wholes['payment_type'] AS INT)) AS payment_type
    FROM good
    WHERE vendor_id IS NOT NULL
    GROUP BY ALL
)
SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           service_type, vendor_id::TEXT, pickup_datetime::TEXT, dropoff_datetime::TEXT,
           pickup_location_id::TEXT, dropoff_location_id::TEXT, passenger_count::TEXT,
           trip_distance::TEXT, fare_amount::TEXT, total_amount::TEXT
       ]], '-')) AS trip_id,
       MAP {1: 'Creative Mobile Technologies', 2: 'VeriFone Inc.', 4: 'Unknown Vendor'}[vendor_id]
           AS vendor_name,
       ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][
           greatest(payment_type, 0)
       ] AS payment_type_name,
       *
FROM trips
