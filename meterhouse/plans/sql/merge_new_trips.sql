SELECT *
FROM yellow_tripdata
QUALIFY year(file_month) < 2020 OR 2020 <= min(year(file_month)) OVER (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                 fare_amount, trip_distance
)
