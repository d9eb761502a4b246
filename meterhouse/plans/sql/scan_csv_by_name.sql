-- uses: lines_by_name
SELECT service, filename,
       field['vendorid'] AS vendorid,
       try_cast(field['pickup_datetime'] AS TIMESTAMP) AS pickup_datetime,
       try_cast(field['dropoff_datetime'] AS TIMESTAMP) AS dropoff_datetime,
       field['store_and_fwd_flag'] AS store_and_fwd_flag,
       field['ratecodeid'] AS ratecodeid,
       field['pulocationid'] AS pulocationid,
       field['dolocationid'] AS dolocationid,
       try_cast(field['passenger_count'] AS INT) AS passenger_count,
       try_cast(field['trip_distance'] AS DOUBLE) AS trip_distance,
       try_cast(field['fare_amount'] AS DOUBLE) AS fare_amount,
       try_cast(field['extra'] AS DOUBLE) AS extra,
       try_cast(field['mta_tax'] AS DOUBLE) AS mta_tax,
       try_cast(field['tip_amount'] AS DOUBLE) AS tip_amount,
       try_cast(field['tolls_amount'] AS DOUBLE) AS tolls_amount,
       try_cast(field['ehail_fee'] AS DOUBLE) AS ehail_fee,
       try_cast(field['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
       try_cast(field['total_amount'] AS DOUBLE) AS total_amount,
       try_cast(field['payment_type'] AS INT) AS payment_type,
       try_cast(field['trip_type'] AS INT) AS trip_type,
       try_cast(field['congestion_surcharge'] AS DOUBLE) AS congestion_surcharge
FROM lines_by_name
WHERE reason IS NULL
