-- uses: files_by_position
SELECT service, filename,
       field['vendorid'] AS vendorid,
       try_cast(field['pickup_datetime'] AS TIMESTAMP) AS pickup_datetime,
       try_cast(field['dropoff_datetime'] AS TIMESTAMP) AS dropoff_datetime,
       field['store_and_fwd_flag'] AS store_and_fwd_flag,
       field['ratecodeid'] AS ratecodeid,
       field['pulocationid'] AS pulocationid,
       field['dolocationid'] AS dolocationid,
       try_cast(field['passenger_count'] AS BIGINT) AS passenger_count,
       try_cast(field['trip_distance'] AS DECIMAL(38, 9)) AS trip_distance,
       try_cast(field['fare_amount'] AS DECIMAL(38, 9)) AS fare_amount,
       try_cast(field['extra'] AS DECIMAL(38, 9)) AS extra,
       try_cast(field['mta_tax'] AS DECIMAL(38, 9)) AS mta_tax,
       try_cast(field['tip_amount'] AS DECIMAL(38, 9)) AS tip_amount,
       try_cast(field['tolls_amount'] AS DECIMAL(38, 9)) AS tolls_amount,
       try_cast(field['ehail_fee'] AS DECIMAL(38, 9)) AS ehail_fee,
       try_cast(field['improvement_surcharge'] AS DECIMAL(38, 9)) AS improvement_surcharge,
       try_cast(field['total_amount'] AS DECIMAL(38, 9)) AS total_amount,
       try_cast(field['payment_type'] AS BIGINT) AS payment_type,
       field['trip_type'] AS trip_type,
       try_cast(field['congestion_surcharge'] AS DECIMAL(38, 9)) AS congestion_surcharge
FROM lines_by_position
JOIN files_by_position USING (service, filename)
WHERE outcome = 'loaded'
