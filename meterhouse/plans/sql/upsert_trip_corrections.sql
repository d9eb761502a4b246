-- The columns after the total only break ties.
SELECT * EXCLUDE (file_month), file_month, min(file_month) OVER ride AS first_file_month
FROM yellow_tripdata
WINDOW ride AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
QUALIFY 1 = row_number() OVER (
    ride ORDER BY file_month DESC, total_amount DESC, passenger_count DESC, trip_distance DESC,
                  ratecodeid DESC, store_and_fwd_flag DESC, payment_type DESC, fare_amount DESC,
                  extra DESC, mta_tax DESC, tip_amount DESC, tolls_amount DESC,
                  improvement_surcharge DESC, congestion_surcharge DESC
)
