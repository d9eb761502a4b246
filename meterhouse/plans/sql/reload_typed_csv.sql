-- uses: line_fields, files_by_name
WITH faulty AS (
    SELECT file_name
    FROM line_fields
    JOIN file_lines USING (line_id)
    WHERE len(fields) != len(names) OR binding = 'name' AND text IS NOT NULL AND CASE kind
        WHEN 'text' THEN false
        WHEN 'time' THEN NOT is_time
        WHEN 'number' THEN NOT is_number
        ELSE whole IS NULL
    END
)
SELECT try_cast(field['vendorid'] AS BIGINT) AS vendorid,
       try_cast(field['pickup_datetime'] AS TIMESTAMP) AS tpep_pickup_datetime,
       try_cast(field['dropoff_datetime'] AS TIMESTAMP) AS tpep_dropoff_datetime,
       try_cast(field['passenger_count'] AS BIGINT) AS passenger_count,
       try_cast(field['trip_distance'] AS DOUBLE) AS trip_distance,
       try_cast(field['ratecodeid'] AS BIGINT) AS ratecodeid,
       field['store_and_fwd_flag'] AS store_and_fwd_flag,
       try_cast(field['pulocationid'] AS BIGINT) AS pulocationid,
       try_cast(field['dolocationid'] AS BIGINT) AS dolocationid,
       try_cast(field['payment_type'] AS BIGINT) AS payment_type,
       try_cast(field['fare_amount'] AS DOUBLE) AS fare_amount,
       try_cast(field['extra'] AS DOUBLE) AS extra,
       try_cast(field['mta_tax'] AS DOUBLE) AS mta_tax,
       try_cast(field['tip_amount'] AS DOUBLE) AS tip_amount,
       try_cast(field['tolls_amount'] AS DOUBLE) AS tolls_amount,
       try_cast(field['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
       try_cast(field['total_amount'] AS DOUBLE) AS total_amount,
       try_cast(field['congestion_surcharge'] AS DOUBLE) AS congestion_surcharge
FROM lines_by_name
JOIN files_by_name USING (service, file_name)
WHERE service = 'yellow' AND list_has_all(names, standard) AND file_name NOT IN (FROM faulty)
