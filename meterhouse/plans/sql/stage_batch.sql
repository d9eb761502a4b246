-- uses: scan_csv_by_name
SELECT service,
       md5(concat(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
                  fare_amount, trip_distance)) AS unique_row_id,
       * EXCLUDE (service)
FROM scan_csv_by_name
