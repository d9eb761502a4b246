-- The raw rows of both services under common names.
SELECT 'green' AS service,
       * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_tripdata
UNION ALL BY NAME
SELECT 'yellow' AS service,
       * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_tripdata
